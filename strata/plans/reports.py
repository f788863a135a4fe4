"""Report visuals and business questions as result tables.

Each function takes the aggregate tables (``sales_summary`` and/or
``customer_360``) and returns the rows a visual or question needs. Rankings
order the aggregated rows only, whose number is bounded by the distinct values
of a dimension; top-k questions use ``orderBy().limit(n)``, which Spark runs as
a per-partition top-k merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import (
    exact_mean,
    exact_sum,
    safe_ratio,
)
from strata.functions.formats import format_measure
from strata.operators.measures import (
    CUSTOMER_360,
    MEASURE_ORDER,
    MEASURES,
    SALES_SUMMARY,
    apply_filters,
    evaluate,
)
from strata.plans.gold import with_calendar


def _ss(ss: DataFrame) -> dict[str, DataFrame]:
    return {SALES_SUMMARY: ss}


def _c360(c360: DataFrame) -> dict[str, DataFrame]:
    return {CUSTOMER_360: c360}


def sales_by(ss: DataFrame, by: Sequence[str]) -> DataFrame:
    """Total sales by the given summary columns; NULL is a group of its own."""
    return evaluate(_ss(ss), ["total_sales"], by=by)


def sales_by_region(ss: DataFrame) -> DataFrame:
    return sales_by(ss, ["sales_region"])


def sales_by_region_for_year(ss: DataFrame, year: int) -> DataFrame:
    """Sales by region for one calendar year, given explicitly (never the clock)."""
    return sales_by(ss.filter(F.col("sales_year") == F.lit(year)), ["sales_region"])


def sales_trend(ss: DataFrame) -> DataFrame:
    """Year rows and year-month rows in one result, from one grouping-sets pass.

    grouping_id tells a year total (month rolled up) from a month whose value is
    NULL, so undated orders get both a year row and a month row.
    """
    agg = ss.groupingSets(
        [["sales_year", "sales_month"], ["sales_year"]], "sales_year", "sales_month"
    ).agg(exact_sum("total_sales").alias("total_sales"), F.grouping_id().alias("_gid"))
    return agg.select(
        F.when(F.col("_gid") == 0, F.lit("month")).otherwise(F.lit("year")).alias("level"),
        "sales_year",
        F.when(F.col("_gid") == 0, F.col("sales_month")).cast("int").alias("sales_month"),
        "total_sales",
    )


def sales_by_segment_share(ss: DataFrame) -> DataFrame:
    """Sales by segment with each segment's share of all sales.

    The share divides by a total over the aggregated segment rows, a handful of
    rows however large the summary is.
    """
    by_segment = sales_by(ss, ["segment"])
    total = F.sum("total_sales").over(Window.partitionBy())
    return by_segment.select("segment", "total_sales", safe_ratio(F.col("total_sales"), total).alias("share"))


def customer_table(c360: DataFrame, filters: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Detail table by name, segment, industry and country; equal rows merge."""
    rows = apply_filters(c360, filters)
    return rows.groupBy("customer_name", "segment", "industry", "country").agg(
        exact_sum("lifetime_sales").alias("lifetime_sales"),
        F.sum("support_ticket_count").cast("bigint").alias("support_tickets"),
        exact_mean("average_satisfaction_score").alias("average_satisfaction"),
    )


def lifetime_by(c360: DataFrame, by: str) -> DataFrame:
    return evaluate(_c360(c360), ["lifetime_sales"], by=[by])


def tickets_by(c360: DataFrame, by: str) -> DataFrame:
    return evaluate(_c360(c360), ["support_tickets"], by=[by])


def slicer_values(c360: DataFrame, columns: Sequence[str] = ("country", "segment")) -> DataFrame:
    """Distinct choices of each slicer column, found in one pass over the profiles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("slicer"), F.col(c).cast("string").alias("value")) for c in columns])
    return c360.select(F.explode(pairs).alias("p")).select("p.slicer", "p.value").distinct()


def support_detail(c360: DataFrame) -> DataFrame:
    """Plain-column support table; customers equal on all four columns merge."""
    return c360.select(
        "customer_name", "support_ticket_count", "critical_ticket_count", "sensitivity_tier"
    ).distinct()


def best_segment(ss: DataFrame) -> DataFrame:
    """The segment with the highest average sales per customer (one row, or none)."""
    ranked = evaluate(_ss(ss), ["average_sales_per_customer"], by=["segment"])
    return ranked.orderBy(
        F.col("average_sales_per_customer").desc_nulls_last(), F.col("segment").asc_nulls_last()
    ).limit(1)


def _with_rank(df: DataFrame, order) -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers(c360: DataFrame, n: int = 5) -> DataFrame:
    """The top ``n`` customers by lifetime sales, ties by customer id."""
    order = [F.col("lifetime_sales").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]
    top = c360.select("customer_id", "customer_name", "lifetime_sales").orderBy(*order).limit(n)
    return _with_rank(top, order).select("rank", "customer_id", "customer_name", "lifetime_sales")


def industries_by_tickets(c360: DataFrame) -> DataFrame:
    """Every industry ranked by support tickets, ties by industry, NULL last."""
    by_industry = tickets_by(c360, "industry")
    order = [F.col("support_tickets").desc_nulls_last(), F.col("industry").asc_nulls_last()]
    return _with_rank(by_industry, order).select("rank", "industry", "support_tickets")


def lowest_satisfaction_regions(c360: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sales regions with the lowest mean customer satisfaction."""
    by_region = evaluate(_c360(c360.filter(F.col("sales_region").isNotNull())), ["average_satisfaction"],
                         by=["sales_region"])
    order = [F.col("average_satisfaction").asc_nulls_last(), F.col("sales_region").asc_nulls_last()]
    top = by_region.orderBy(*order).limit(n)
    return _with_rank(top, order).select("rank", "sales_region", "average_satisfaction")


def monthly_sales_calendar(ss: DataFrame) -> DataFrame:
    """Sales per calendar month over a gap-free month calendar.

    The calendar is generated from a one-row aggregate of the first and last
    month, so months without sales appear with zeros.
    """
    dated = ss.filter(F.col("sales_year").isNotNull() & F.col("sales_month").isNotNull())
    per_month = dated.groupBy("sales_year", "sales_month").agg(
        exact_sum("total_sales").alias("_sales"), F.sum("order_count").cast("bigint").alias("_orders")
    )
    first_day = F.make_date(F.col("sales_year"), F.col("sales_month"), F.lit(1))
    bounds = dated.agg(F.min(first_day).alias("lo"), F.max(first_day).alias("hi")).filter(F.col("lo").isNotNull())
    months = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(
        F.year("m").cast("int").alias("sales_year"), F.month("m").cast("int").alias("sales_month")
    )
    return months.join(per_month, ["sales_year", "sales_month"], "left").select(
        "sales_year",
        "sales_month",
        F.coalesce(F.col("_sales"), F.lit(0.0)).alias("total_sales"),
        F.coalesce(F.col("_orders"), F.lit(0).cast("bigint")).alias("order_count"),
    )


def executive_summary(ss: DataFrame, c360: DataFrame) -> DataFrame:
    """All ten measures in one row, each on its home table; the tables are never joined."""
    return evaluate({SALES_SUMMARY: ss, CUSTOMER_360: c360}, MEASURE_ORDER)


def formatted_kpis(summary: DataFrame) -> DataFrame:
    """One row per measure of the executive summary: name, value and display text."""
    pairs = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURE_ORDER
    ])
    long = summary.select(F.explode(pairs).alias("p")).select("p.measure", "p.value")
    display = None
    for name in MEASURE_ORDER:
        fmt = format_measure(F.col("value"), MEASURES[name].style)
        display = (F.when(F.col("measure") == name, fmt) if display is None
                   else display.when(F.col("measure") == name, fmt))
    return long.withColumn("display", display)


def true_active_customers(cells: DataFrame) -> DataFrame:
    """Distinct buyers per segment and year beside the model's summed cell count.

    ``cells`` has one row per summary cell and customer (``gold.customer_cells``). Counting
    them per (segment, year) gives the summed per-cell distinct counts, and counting their
    distinct customers gives the true distinct count.
    """
    per_customer = cells.groupBy("segment", "sales_year", "customer_id").agg(F.count(F.lit(1)).alias("_cells"))
    return per_customer.groupBy("segment", "sales_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_customers"),
        F.sum("_cells").cast("bigint").alias("cell_customer_sum"),
    )


def approx_active_customers(known_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per segment and year from mergeable sketches.

    Each task builds a HyperLogLog++ sketch per group and only sketches are
    shuffled, so a heavy customer or group costs no more than a light one.
    """
    return with_calendar(known_orders).groupBy("segment", "sales_year").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def weighted_averages(
    known_orders: DataFrame, ss: DataFrame, tickets: DataFrame, customers: DataFrame, c360: DataFrame
) -> DataFrame:
    """Order- and ticket-weighted means beside the model's means of means, in one row.

    The four inputs are stacked with their own columns and aggregated once.
    Tickets are summed per customer before they are matched to known customers,
    so a customer with many tickets is one row in that join.
    """
    per_customer = tickets.groupBy("customer_id").agg(
        F.sum("satisfaction_score").alias("_score_sum"), F.count("satisfaction_score").alias("_score_n")
    )
    known_scores = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    parts = [
        known_orders.select(F.col("discount_pct").alias("_disc")),
        ss.select(F.col("average_discount_pct").alias("_cell_disc")),
        known_scores.select("_score_sum", "_score_n"),
        c360.select(F.col("average_satisfaction_score").alias("_cust_sat")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        exact_mean("_disc").alias("weighted_discount_pct"),
        exact_mean("_cell_disc").alias("cell_mean_discount_pct"),
        F.try_divide(F.sum("_score_sum").cast("double"), F.sum("_score_n").cast("double")).alias(
            "ticket_weighted_satisfaction"),
        exact_mean("_cust_sat").alias("customer_mean_satisfaction"),
    )
