"""Hand-made rows for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from strata.functions.columns import mask_prefix, parse_iso_date, title_case
from strata.jobs import aggregates, governance
from strata.operators import policies as pol
from strata.operators.changes import CUSTOMER_IMAGE, apply_changes
from strata.operators.measures import MeasureGrainError, evaluate
from strata.plans import gold, reports, silver
from strata.sources.raw import RAW_SCHEMAS
from tests.conftest import data_dir

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["sales_orders"])


def order(oid, cust="C-1", prod="P-1", date="2024-03-05", qty=1, disc=0.0, amount=10.0, loaded=T0):
    return (oid, cust, prod, date, qty, disc, amount, "Web", "erp", loaded)


def customers_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["customers"])


def customer(cid, name="acme", segment="SMB", industry="Retail", region="R-1", country=None,
             owner="Owner A", created="2020-01-01", tier="Public"):
    return (cid, name, segment, industry, region, country, owner, created, tier)


def regions_df(spark, rows=None):
    rows = rows or [("R-1", "North America", "West", "United States"), ("R-2", "EMEA", "North", "Germany")]
    return spark.createDataFrame(rows, RAW_SCHEMAS["regions"])


def products_df(spark, rows=None):
    rows = rows or [("P-1", "Widget", "Hardware", 5.0)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["products"])


def tickets_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["support_tickets"])


def test_dedupe_is_repeatable_under_any_partitioning(spark):
    rows = [order("O-1", amount=5.0), order("O-1", amount=7.0), order("O-1", amount=7.0)]
    df = orders_df(spark, rows)
    got = {tuple(silver.silver_orders(df.repartition(n)).collect()[0]) for n in (1, 3, 7)}
    assert len(got) == 1
    assert list(got)[0][6] == 5.0


def test_later_zero_copy_removes_the_order(spark):
    later = T0 + dt.timedelta(days=3)
    df = orders_df(spark, [order("O-1", amount=50.0), order("O-1", amount=0.0, loaded=later)])
    assert silver.silver_orders(df).count() == 0


@pytest.mark.parametrize("amount", [0.0, -4.0, None, float("nan"), float("inf")])
def test_non_positive_and_non_finite_amounts_drop(spark, amount):
    assert silver.silver_orders(orders_df(spark, [order("O-1", amount=amount)])).count() == 0


def test_unparsable_date_keeps_order_with_null_calendar(spark):
    conformed = silver.silver_orders(orders_df(spark, [order("O-1", date="bad"), order("O-2", date=" 2024-2-9 ")]))
    dates = {r.order_id: r.order_date for r in conformed.collect()}
    assert dates == {"O-1": None, "O-2": dt.date(2024, 2, 9)}
    cal = gold.with_calendar(conformed).filter(F.col("order_id") == "O-1").first()
    assert cal.sales_year is None and cal.sales_month is None


@pytest.mark.parametrize("text,expected", [
    ("2024-02-30", None), ("2023-13-01", None), ("20240115", None), ("0000-00-00", None), ("", None),
    (" 2024-01-15 ", dt.date(2024, 1, 15)), ("2024-1-5", dt.date(2024, 1, 5)),
])
def test_iso_date_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_iso_date("s").alias("d")).first().d
    assert got == expected


def test_region_lookup_and_country_fallback(spark):
    cust = customers_df(spark, [
        customer("C-1", country=None), customer("C-2", country="Canada"), customer("C-3", region="R-9"),
        customer("C-4", country=""),
    ])
    got = {r.customer_id: (r.geo, r.country) for r in silver.silver_customers(cust, regions_df(spark)).collect()}
    assert got == {"C-1": ("North America", "United States"), "C-2": ("North America", "Canada"),
                   "C-3": (None, None), "C-4": ("North America", "")}


def test_unknown_customer_and_product(spark):
    orders = silver.silver_orders(orders_df(spark, [order("O-1", cust="C-404"), order("O-2", prod="P-404")]))
    cust = silver.silver_customers(customers_df(spark, [customer("C-1")]), regions_df(spark))
    fact = silver.customer_orders(orders, cust, silver.silver_products(products_df(spark)))
    rows = fact.collect()
    assert [r.order_id for r in rows] == ["O-2"]
    assert rows[0].category is None and rows[0].product_name is None
    profiles = gold.customer_360_from_silver(cust, orders, silver.silver_support_tickets(tickets_df(spark, [])))
    assert profiles.count() == 1


def test_profile_zero_fills_four_columns_and_never_multiplies(spark):
    cust = silver.silver_customers(customers_df(spark, [customer("C-1"), customer("C-2")]), regions_df(spark))
    orders = silver.silver_orders(orders_df(spark, [order("O-1", amount=10.0), order("O-2", amount=5.5)]))
    tickets = silver.silver_support_tickets(tickets_df(spark, [
        ("T-1", "C-1", "2024-01-01", None, "Critical", "Access", 5),
        ("T-2", "C-1", "2024-01-02", "2024-01-03", "critical", "Access", None),
        ("T-3", "C-1", "2024-01-02", None, None, "Access", 1),
    ]))
    got = {r.customer_id: r for r in gold.customer_360_from_silver(cust, orders, tickets).collect()}
    one, two = got["C-1"], got["C-2"]
    assert (one.order_count, one.lifetime_sales, one.support_ticket_count, one.critical_ticket_count) == (2, 15.5, 3, 1)
    assert one.average_satisfaction_score == 3.0
    assert (two.order_count, two.lifetime_sales, two.support_ticket_count, two.critical_ticket_count) == (0, 0.0, 0, 0)
    assert two.last_order_date is None and two.average_satisfaction_score is None


def test_active_customers_sum_cells_and_satisfaction_is_mean_of_means(spark):
    cust = silver.silver_customers(customers_df(spark, [customer("C-1"), customer("C-2")]), regions_df(spark))
    orders = silver.silver_orders(orders_df(spark, [order("O-1", date="2024-01-05"), order("O-2", date="2024-02-05")]))
    fact = silver.customer_orders(orders, cust, silver.silver_products(products_df(spark)))
    ss = gold.sales_summary(fact)
    tickets = silver.silver_support_tickets(tickets_df(spark, [
        ("T-1", "C-1", "2024-01-01", None, "Low", "Access", 5), ("T-2", "C-1", "2024-01-01", None, "Low", "Access", 5),
        ("T-3", "C-1", "2024-01-01", None, "Low", "Access", 5), ("T-4", "C-2", "2024-01-01", None, "Low", "Access", 1),
    ]))
    c360 = gold.customer_360_from_silver(cust, orders, tickets)
    row = reports.executive_summary(ss, c360).first()
    assert row.active_customers == 2
    assert row.customer_count == 2
    assert row.average_satisfaction == 3.0
    assert row.total_sales == row.lifetime_sales == 20.0


def test_kpis_on_empty_input_have_one_row(spark):
    empty = spark.createDataFrame([], gold.customer_360(
        silver.silver_customers(customers_df(spark, []), regions_df(spark)),
        gold.order_summary(silver.silver_orders(orders_df(spark, []))),
        gold.ticket_summary(silver.silver_support_tickets(tickets_df(spark, []))),
    ).schema)
    rows = gold.executive_kpis(empty).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (0, None, None, None, None)


def test_title_case_and_mask(spark):
    df = spark.createDataFrame([("o'neil mc-DONALD",), ("al",), (None,), ("  two  words",)], "n string")
    got = [tuple(r) for r in df.select(title_case("n").alias("t"), mask_prefix(title_case("n")).alias("m")).collect()]
    assert got == [("O'neil Mc-donald", "O'n****"), ("Al", "****"), (None, None), ("  Two  Words", "  T****")]


def test_measure_grain_is_enforced(spark):
    ss = aggregates.sales_summary_table(spark, data_dir("sf0.001"))
    with pytest.raises(MeasureGrainError):
        evaluate({"sales_summary": ss}, ["total_sales"], by=["account_owner"])
    c360 = aggregates.customer_profiles(spark, data_dir("sf0.001"))
    with pytest.raises(MeasureGrainError):
        evaluate({"sales_summary": ss, "customer_360": c360}, ["total_sales", "lifetime_sales"], by=["segment"])


def test_denied_column_fails_in_select_filter_sort_and_group(spark):
    view = governance.analyst_profiles(spark, data_dir("sf0.001"))
    assert "sensitivity_tier" not in view.columns
    for attempt in (
        lambda: view.select("sensitivity_tier"),
        lambda: view.filter(F.col("sensitivity_tier") == "Public"),
        lambda: view.filter("sensitivity_tier = 'Public'"),
        lambda: view.orderBy("sensitivity_tier"),
        lambda: view.groupBy("sensitivity_tier").count(),
    ):
        with pytest.raises(AnalysisException):
            attempt().collect()


def test_support_detail_fails_for_analysts_only(spark):
    c360 = aggregates.customer_profiles(spark, data_dir("sf0.001"))
    with pytest.raises(pol.DeniedColumnError):
        governance.support_detail_for(c360, governance.ANALYST)
    assert governance.support_detail_for(c360, pol.Principal.of("m", "SalesManagers")).count() > 0


def test_persona_views_are_published_and_protected(spark):
    governance.persona_profiles(spark, data_dir("sf0.001")).count()
    analyst = spark.table("customer_360_analyst")
    assert "sensitivity_tier" not in analyst.columns
    with pytest.raises(AnalysisException):
        spark.sql("SELECT * FROM customer_360_analyst WHERE sensitivity_tier = 'Public'").collect()
    assert analyst.filter(F.col("country") != "United States").count() == 0
    mixed = spark.table("customer_360_mixed")
    assert "sensitivity_tier" not in mixed.columns
    manager = spark.table("customer_360_manager")
    assert manager.count() == aggregates.customer_profiles(spark, data_dir("sf0.001")).count()


def test_role_filter_can_be_switched_off(spark):
    on = governance.role_visible_customers(spark, data_dir("sf0.001"))
    off = governance.role_visible_customers(spark, data_dir("sf0.001"), enabled=False)
    n = aggregates.customer_profiles(spark, data_dir("sf0.001")).count()
    assert off.filter(F.col("principal") == "guest").count() == n
    assert on.filter(F.col("principal") == "guest").count() < n


def test_changes_highest_sequence_wins_and_deletes_stick(spark):
    snap = customers_df(spark, [customer("C-1", name="first"), customer("C-2", name="two"), customer("C-3")])
    feed_schema = RAW_SCHEMAS["customer_changes"]
    ts = T0

    def change(cid, name, op, seq):
        return (cid, name, None, None, None, None, None, None, None, op, seq, ts)

    feed = spark.createDataFrame([
        change("C-1", "updated", "U", 5),
        change("C-1", "older", "U", 3),          # an old update arriving late
        change("C-2", None, "D", 4),
        change("C-2", "stale", "U", 2),          # an old update after the delete
        change("C-4", "new", "I", 1),
        change("C-4", "new", "I", 1),            # delivered twice
        change("C-3", None, "D", 6),
        change("C-3", "back", "I", 7),           # re-insert after delete
    ], feed_schema)
    got = {r.customer_id: r.customer_name for r in apply_changes(snap, feed, ["customer_id"], CUSTOMER_IMAGE).collect()}
    assert got == {"C-1": "updated", "C-3": "back", "C-4": "new"}


def test_formatted_kpis_display(spark):
    row = spark.createDataFrame(
        [(1234.5, 41851, 10, -2.5, 0.075, 0.0, 3, 2.96, 1, 2)],
        "total_sales double, active_customers long, order_count long, average_sales_per_customer double, "
        "average_discount_pct double, lifetime_sales double, support_tickets long, average_satisfaction double, "
        "critical_tickets long, customer_count long",
    )
    got = {r.measure: r.display for r in reports.formatted_kpis(row).collect()}
    assert got["total_sales"] == "$1,235"
    assert got["active_customers"] == "41,851"
    assert got["average_sales_per_customer"] == "($3)"
    assert got["average_discount_pct"] == "7.5%"
    assert got["average_satisfaction"] == "3.0"
    assert got["lifetime_sales"] == "$0"


def test_approx_customers_within_five_percent(spark):
    exact = {(r.segment, r.sales_year): r.distinct_customers
             for r in aggregates.distinct_vs_cell_customers(spark, data_dir("sf0.01")).collect()}
    approx = {(r.segment, r.sales_year): r.approx_customers
              for r in aggregates.estimated_active_customers(spark, data_dir("sf0.01")).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n <= 1:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_sales_trend_levels_add_up(spark):
    rows = aggregates.yearly_monthly_sales(spark, data_dir("odd")).collect()
    years = {r.sales_year: r.total_sales for r in rows if r.level == "year"}
    months = {}
    for r in rows:
        if r.level == "month":
            months[r.sales_year] = months.get(r.sales_year, 0.0) + r.total_sales
    assert set(years) == set(months)
    for y in years:
        assert years[y] == pytest.approx(months[y], rel=1e-9)


def test_hot_customer_split_join_equals_plain_join(spark):
    from strata.operators.joins import hot_keys, split_skewed_lookup

    # Made-up skew: one customer holds most order rows, one order has no customer key.
    rows = [(f"O-{i}", "C-HOT" if i % 3 else f"C-{i % 7}") for i in range(300)] + [("O-x", None)]
    fact = spark.createDataFrame(rows, "order_id string, customer_id string").repartition(4)
    dim = spark.createDataFrame([("C-HOT", "big")] + [(f"C-{i}", "n") for i in range(5)],
                                "customer_id string, label string")
    hot = hot_keys(fact, "customer_id", partitions=4)
    assert hot == ["C-HOT"]
    for how in ("inner", "left"):
        plain = sorted(map(tuple, fact.join(dim, "customer_id", how).collect()), key=repr)
        split = sorted(map(tuple, split_skewed_lookup(fact, dim, "customer_id", how, hot).collect()), key=repr)
        assert split == plain


def test_utc_date_ignores_session_time_zone(spark):
    from strata.functions.columns import utc_date

    ts = dt.datetime(2025, 7, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2025, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
