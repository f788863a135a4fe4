"""Steps whose shuffles, files and memory must stay small as tables grow."""

from __future__ import annotations

import glob
import re

import pytest
from pyspark.sql import functions as F
from strata.jobs.layers import Layers
from strata.operators import dedupe
from strata.operators.dedupe import split_repeats
from strata.operators.joins import hashed_or_broadcast
from strata.plans import gold, incremental, silver
from strata.plans.incremental import CustomerProfileStore, conformed_orders_table, touched
from strata.sources import files
from tests.conftest import data_dir
from tests.test_plans import formatted_plan


def test_repeats_are_split_from_single_rows(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id")).alias("k"), F.col("id").alias("v"))
    rows = rows.union(rows.where("v % 100 = 7"))
    once, repeated = (part.collect() for part in split_repeats(rows, ["k"]))
    assert sorted(once + repeated, key=lambda r: r.v) == sorted(rows.collect(), key=lambda r: r.v)
    keys = [r.k for r in once]
    assert len(set(keys)) == len(keys) and not set(keys) & {r.k for r in repeated}
    assert len(repeated) < 300


def test_only_repeated_orders_are_shuffled_whole(spark):
    orders = Layers(spark, data_dir("sf0.001")).raw.sales_orders
    once, _ = split_repeats(orders, ["order_id"])
    assert "hashpartitioning(order_id" not in formatted_plan(once)
    assert "Union" in formatted_plan(silver.silver_orders(orders))


def test_stores_land_orders_as_they_come(spark, scratch_dir):
    lay = Layers(spark, data_dir("odd"))
    monthly = conformed_orders_table(spark, f"{scratch_dir}/monthly")
    monthly.refresh(lay.raw.sales_orders)
    profiles = CustomerProfileStore(spark, f"{scratch_dir}/profiles", lay.customers)
    profiles.refresh(lay.raw.sales_orders, lay.raw.support_tickets)
    assert monthly.landed.rows().count() == profiles.orders.rows().count() == lay.raw.sales_orders.count()
    assert profiles.tickets.rows().count() == lay.raw.support_tickets.count()


def test_cells_of_customers_need_no_sort_by_customer(spark):
    lay = Layers(spark, data_dir("sf0.001"))
    plan = formatted_plan(gold.customer_cells(gold.month_totals(lay.orders), lay.customers, lay.products))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_repeated_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(dedupe, "KEYS_PER_TASK", 100)
    _, repeated = split_repeats(spark.range(1000).withColumn("v", F.lit(1)), ["id"])
    assert ", 11), REPARTITION_BY_NUM" in formatted_plan(repeated)


def test_a_lone_batch_is_not_searched_for_older_copies(spark):
    rows = spark.range(20).select("id", (F.col("id") % 3).alias("v"), F.lit(0).alias("batch"))
    found = touched(rows, 0, "id", ["v"])
    assert "Join" not in formatted_plan(found)
    assert sorted(r.v for r in found.collect()) == [0, 1, 2]


def test_a_batch_looks_for_repeated_orders_once(spark, scratch_dir, monkeypatch):
    calls = []
    marks = dedupe.repeat_marks
    for module in (dedupe, incremental):
        monkeypatch.setattr(module, "repeat_marks", lambda *args: calls.append(args) or marks(*args))
    orders = Layers(spark, data_dir("odd")).raw.sales_orders
    store = conformed_orders_table(spark, scratch_dir)
    for batch in (0, 1):
        store.apply(orders, batch)
        assert len(calls) == batch + 1
    assert store.read().count() == silver.silver_orders(orders).count()


def test_summary_sums_orders_per_category_before_they_meet_customers(spark):
    lay = Layers(spark, data_dir("sf0.001"))
    sums = [line for line in formatted_plan(lay.sales_summary).splitlines() if line.startswith("Keys")]
    assert any("category" in line for line in sums) and not any("product_id" in line and "sales_year" in line for line in sums)


def test_a_large_catalogue_gives_the_same_summary(spark, monkeypatch):
    lay = Layers(spark, data_dir("odd"))
    expected = lay.sales_summary.collect()
    monkeypatch.setattr(gold, "broadcast_if_small", lambda products: products)
    found = gold.sales_summary_from_orders(lay.orders, lay.customers, lay.products).collect()
    assert sorted(map(str, found)) == sorted(map(str, expected))


def test_csv_files_do_not_grow_with_the_table(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    rows = spark.range(35).select("id", F.lit("two\nlines").alias("text")).coalesce(1)
    files.write_csv(rows, f"{scratch_dir}/many")
    files.write_csv(rows, f"{scratch_dir}/one", single_file=True)
    assert [len(glob.glob(f"{scratch_dir}/{name}/*.csv")) for name in ("many", "one")] == [4, 1]
    assert files.read_csv(spark, f"{scratch_dir}/many", rows.schema).count() == 35


def test_large_side_of_a_lookup_is_not_sorted(spark):
    rows = spark.range(300_000).withColumn("v", F.col("id") % 7)
    for known, join in ((100_001, "ShuffledHashJoin"), (100, "BroadcastHashJoin")):
        found = rows.join(hashed_or_broadcast(spark.range(known)), "id")
        plan = formatted_plan(found)
        assert join in plan and "SortMergeJoin" not in plan
        assert found.count() == known


def test_summary_of_the_fact_groups_orders_by_few_columns(spark):
    lay = Layers(spark, data_dir("odd"))
    summary = gold.sales_summary_from_fact(lay.customer_orders, lay.customers)
    by_customer = re.findall(r"hashpartitioning\(([^()]*customer_id[^()]*)\)", formatted_plan(summary))
    assert by_customer and not any("geo#" in keys for keys in by_customer)
    got, expected = ({tuple(r)[:8]: tuple(r)[8:] for r in s.collect()} for s in (summary, gold.sales_summary(lay.customer_orders)))
    assert got.keys() == expected.keys()
    for cell, values in got.items():
        assert values == pytest.approx(expected[cell])
