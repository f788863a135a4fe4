"""Seeded synthetic tables: repeatable, sized as asked, references valid."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.jobs import storage
from strata.plans import silver
from strata.sources.raw import RawTables
from strata.plans.refresh import StageFailedError, seeded_refresh
from strata.sources.lake import Lake
from strata.sources.seed import dense_index, padded_id, seed_raw_tables
from tests.conftest import data_dir


def test_dense_index_numbers_keys_in_order(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(57)] + [("k001",)], "k string").repartition(5)
    got = sorted((r.k, r.idx) for r in dense_index(df, "k").collect())
    assert got == [(f"k{i:03d}", i) for i in range(57)]


def test_ids_are_padded_to_twelve_digits(spark):
    numbers = [0, 42, 999_999_999_999]
    ids = spark.createDataFrame([(n,) for n in numbers], "n bigint").select(padded_id("O-", F.col("n"))).collect()
    assert [r[0] for r in ids] == [f"O-{n:012d}" for n in numbers]


def test_seed_is_repeatable_sized_and_referentially_valid(spark):
    raw = RawTables(spark, data_dir("odd"))
    regions = silver.silver_regions(raw.regions)
    products = silver.silver_products(raw.products)
    a = seed_raw_tables(spark, regions, products, 300, orders=1500, tickets=600, seed=7)
    b = seed_raw_tables(spark, regions, products, 300, orders=1500, tickets=600, seed=7)
    for name in a:
        assert sorted(a[name].collect()) == sorted(b[name].collect())
    assert a["customers"].count() == 300
    assert a["sales_orders"].count() == 1500
    assert a["support_tickets"].count() == 600
    cust = a["customers"].select("customer_id")
    assert a["sales_orders"].join(cust, "customer_id", "left_anti").count() == 0
    assert a["support_tickets"].join(cust, "customer_id", "left_anti").count() == 0
    assert a["sales_orders"].join(products, "product_id", "left_anti").count() == 0
    assert a["customers"].join(regions, "region_id", "left_anti").count() == 0
    c = seed_raw_tables(spark, regions, products, 300, orders=1500, tickets=600, seed=8)
    assert sorted(c["sales_orders"].collect()) != sorted(a["sales_orders"].collect())


def test_seed_report_job(spark):
    rows = {r.table_name: r for r in storage.seeded_tables_report(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"customers", "owner_map", "sales_orders", "support_tickets"}
    assert all(r.orphan_references == 0 for r in rows.values())
    assert rows["sales_orders"].row_count == rows["sales_orders"].distinct_keys
    assert rows["sales_orders"].row_count == 23 * rows["customers"].row_count


def test_an_empty_lake_is_filled_and_built(spark, scratch_dir):
    lake = Lake(spark, scratch_dir)
    rows = {row.layer: row for row in seeded_refresh(spark, lake, 40, 500, 90, seed=3).collect()}
    assert list(rows) == ["raw", "silver", "gold"]
    for row in rows.values():
        assert (row.customers, row.orders, row.support_tickets) == (40, 500, 90)
        assert row.total_sales == pytest.approx(rows["raw"].total_sales, rel=1e-12) and row.total_sales > 0
    assert (lake.count("raw", "regions"), lake.count("raw", "products")) == (5, 6)
    again = seeded_refresh(spark, Lake(spark, scratch_dir + "-again"), 40, 500, 90, seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows.values()))
    with pytest.raises(StageFailedError, match="seed"):
        seeded_refresh(spark, Lake(spark, scratch_dir + "-none"), 0, 0, 0, seed=3)
