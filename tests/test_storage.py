"""Lake writes, layer builds, refresh, audit and file sources."""

from __future__ import annotations

import math
import os
import shutil
import threading
from functools import partial

import pytest
from pyspark.sql import functions as F

from strata.jobs import storage
from strata.plans import refresh
from strata.session import at_once
from strata.sources import files
from strata.sources.lake import Lake
from strata.sources.raw import MissingTableError, RawTables, raw_path
from tests.compare import duck_rows
from tests.conftest import data_dir

SMALL = "sf0.001"


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def multiset(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_raw_copy_keeps_rows_and_reruns_identically(spark, scratch_dir):
    raw = RawTables(spark, data_dir(SMALL))
    lake = Lake(spark, scratch_dir)
    first = dict(refresh.copy_sources(spark, data_dir(SMALL), lake))
    for t, n in first.items():
        assert n == raw[t].count()
        assert multiset(lake.read("raw", t)) == multiset(raw[t])
    v1 = lake.current_version("raw", "customers")
    second = dict(refresh.copy_sources(spark, data_dir(SMALL), lake))
    assert second == first
    assert lake.current_version("raw", "customers") != v1
    assert multiset(lake.read("raw", "customers")) == multiset(raw["customers"])


def test_raw_copy_missing_source_names_it_and_writes_nothing(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    for t in ["regions", "products", "customers", "support_tickets"]:
        shutil.copy(raw_path(data_dir(SMALL), t), os.path.join(src, f"{t}.parquet"))
    lake = Lake(spark, os.path.join(scratch_dir, "lake"))
    with pytest.raises(MissingTableError, match="sales_orders"):
        refresh.copy_sources(spark, src, lake)
    assert not lake.exists("raw", "regions")


def test_copy_job_reports_every_row(spark):
    got = {r.table_name: r.row_count for r in storage.copy_raw_layer(spark, data_dir("odd")).collect()}
    raw = RawTables(spark, data_dir("odd"))
    assert got == {t: raw[t].count() for t in ["regions", "products", "customers", "sales_orders",
                                               "support_tickets"]}


@pytest.mark.parametrize("dataset", [SMALL, "odd"])
def test_full_refresh_counts_match_plain_sql(spark, dataset):
    got = {r.table_name: r.row_count for r in storage.refresh_all_layers(spark, data_dir(dataset)).collect()}
    from strata.jobs.duckdb_sql import with_gold

    names = {
        "silver.regions": "s_regions", "silver.products": "s_products", "silver.customers": "s_customers",
        "silver.orders": "s_orders", "silver.support_tickets": "s_tickets",
        "silver.customer_orders": "s_customer_orders", "gold.sales_summary": "g_sales_summary",
        "gold.customer_360": "g_customer_360",
    }
    sql = with_gold(" UNION ALL ".join(f"SELECT '{k}', count(*) FROM {v}" for k, v in names.items()))
    expected = dict(duck_rows(data_dir(dataset), sql)[1])
    expected["gold.executive_kpis"] = 1
    assert got == expected
    assert list(got) == list(names) + ["gold.executive_kpis"]


def test_layer_tables_equal_queries_and_rerun_identical(spark, scratch_dir):
    raw = RawTables(spark, data_dir("odd"))
    lake = Lake(spark, scratch_dir)
    refresh.full_refresh(spark, raw, lake)
    first = {t: multiset(lake.read("gold", t)) for t in refresh.GOLD_TABLES}
    refresh.full_refresh(spark, raw, lake)
    assert {t: multiset(lake.read("gold", t)) for t in refresh.GOLD_TABLES} == first
    from strata.jobs.layers import Layers

    lay = Layers(spark, data_dir("odd"))
    assert multiset(lake.read("gold", "customer_360")) == multiset(lay.customer_360)
    assert multiset(lake.read("silver", "orders")) == multiset(lay.orders)


def test_failed_stage_is_named_and_later_stages_do_not_run(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    ran = []

    def boom():
        raise ValueError("broken input")

    with pytest.raises(refresh.StageFailedError, match="stage 'silver'"):
        refresh.run_stages([("silver", boom), ("gold", lambda: ran.append("gold") or [])])
    assert ran == []
    with pytest.raises(refresh.StageFailedError, match="gold"):
        refresh.run_stages([("gold", lambda: refresh.build_gold(lake))])


def test_audit_covers_every_layer(spark):
    rows = storage.audit_all_layers(spark, data_dir(SMALL)).collect()
    layers = {(r.layer, r.table_name): r.row_count for r in rows}
    assert len([k for k in layers if k[0] == "raw"]) == 7
    assert len([k for k in layers if k[0] == "silver"]) == 6
    assert layers[("gold", "executive_kpis")] == 1


def test_csv_round_trip_keeps_nulls_empties_quotes_and_spaces(spark, scratch_dir):
    # Made-up rows exercising the CSV dialect.
    rows = [
        ("R-1", "North, America", 'say "hi"', "Canada  "),
        ("R-2", None, "", "line\nbreak"),
        ("R-2", None, "", "line\nbreak"),
        ("R-3", "Ünïcode", " lead", None),
    ]
    df = spark.createDataFrame(rows, "region_id string, geo string, sales_region string, country string")
    out = os.path.join(scratch_dir, "csv")
    files.write_csv(df, out, single_file=True)
    files.write_csv(df, out, single_file=True)
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    back = files.read_csv(spark, out, "region_id string, geo string, sales_region string, country string")
    assert multiset(back) == multiset(df)


def test_csv_export_job_round_trips_regions(spark):
    back = storage.export_regions_csv(spark, data_dir("odd"))
    assert multiset(back) == multiset(RawTables(spark, data_dir("odd")).regions)


def test_fallback_skips_missing_and_names_all_when_none(spark, scratch_dir):
    got = storage.regions_with_fallback(spark, data_dir("odd"))
    assert multiset(got) == multiset(RawTables(spark, data_dir("odd")).regions)
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    with pytest.raises(MissingTableError, match="regions.*a.*b"):
        files.read_first_available(spark, "regions", [a, b])
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception) as err:
        files.read_first_available(spark, "regions", [bad, raw_path(data_dir("odd"), "regions")]).collect()
    assert not isinstance(err.value, MissingTableError)


def test_external_link_sees_new_files_without_relinking(spark, scratch_dir):
    loc = os.path.join(scratch_dir, "products")
    spark.createDataFrame([("P-1", "a", "c", 1.0)], "product_id string, product_name string, category string, "
                          "list_price double").write.parquet(loc)
    linked = files.link_external(spark, "linked_products_test", loc)
    assert linked.count() == 1
    spark.createDataFrame([("P-2", "b", "c", 2.0)], "product_id string, product_name string, category string, "
                          "list_price double").write.mode("append").parquet(loc)
    assert spark.table("linked_products_test").count() == 2
    files.link_external(spark, "linked_products_test", loc)
    assert spark.table("linked_products_test").filter(F.col("product_id") == "P-2").count() == 1


def test_linked_products_job_reads_all_rows(spark):
    got = storage.linked_products(spark, data_dir("odd"))
    assert multiset(got) == multiset(RawTables(spark, data_dir("odd")).products)


@pytest.mark.parametrize("name", ["copy_raw_layer", "build_conformed_layer", "build_aggregate_layer",
                                  "audit_all_layers", "export_regions_csv", "regions_with_fallback",
                                  "linked_products"])
def test_storage_jobs_match_sql(spark, name):
    from tests.compare import assert_same_rows

    job = getattr(storage, name)
    sql = getattr(storage, name.upper() + "_SQL")
    assert_same_rows(job(spark, data_dir("odd")), data_dir("odd"), sql)


def test_independent_steps_run_side_by_side(spark):
    meeting = threading.Barrier(2, timeout=60)

    def step(n: int) -> int:
        meeting.wait()
        return spark.range(n).count()

    assert at_once(spark, [partial(step, 3), partial(step, 5)]) == [3, 5]


def test_other_steps_end_before_a_failure_is_raised(spark):
    done = []

    def fail() -> None:
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        at_once(spark, [fail, lambda: done.append(spark.range(7).count())])
    assert done == [7]
