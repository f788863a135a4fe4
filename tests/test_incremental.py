"""Incremental refreshes equal full rebuilds and rewrite only what new rows touch."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from strata.jobs import increments as inc
from strata.jobs.layers import Layers
from strata.plans.gold import SUMMARY_COLUMNS
from strata.plans.incremental import copied_orders, incremental_copy, order_copy_target, sales_summary_table
from strata.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "upserted_order_copy": (inc.upserted_order_copy, inc.UPSERTED_ORDER_COPY_SQL),
    "refreshed_sales_summary": (inc.refreshed_sales_summary, inc.REFRESHED_SALES_SUMMARY_SQL),
    "refreshed_customer_profiles": (inc.refreshed_customer_profiles, inc.REFRESHED_CUSTOMER_PROFILES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_incremental_matches_full_rebuild_sql(spark, name, dataset):
    job, sql = CASES[name]
    raw_dir = data_dir(dataset)
    assert_same_rows(job(spark, raw_dir), raw_dir, sql)


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def multiset(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def landed_before(orders, day):
    return orders.where(F.col("loaded_at") < F.lit(dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)))


def summary(store):
    return multiset(store.read().select(*SUMMARY_COLUMNS))


def test_summary_refresh_can_run_again(spark, scratch_dir):
    lay = Layers(spark, data_dir("odd"))
    orders = lay.raw.sales_orders
    store = sales_summary_table(spark, scratch_dir, lay.customers, lay.products)
    store.refresh(landed_before(orders, "2025-10-01"))
    store.refresh(orders)
    expected = multiset(lay.sales_summary)
    assert summary(store) == expected
    store.refresh(orders)
    assert summary(store) == expected


@pytest.mark.parametrize("stop_at", ["landed rows", "months", "cursor"])
def test_refresh_that_stops_half_way_loses_nothing(spark, scratch_dir, monkeypatch, stop_at):
    lay = Layers(spark, data_dir("odd"))
    orders = lay.raw.sales_orders
    store = sales_summary_table(spark, scratch_dir, lay.customers, lay.products)
    store.refresh(landed_before(orders, "2025-10-01"))
    before, expected = summary(store), multiset(lay.sales_summary)
    write, written = DataFrameWriter.parquet, []

    def stopping_write(self, path, *args, **kwargs):
        written.append(path)
        if len(written) == {"landed rows": 1, "months": 2, "cursor": 3}[stop_at]:
            raise KeyboardInterrupt
        return write(self, path, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping_write)
        with pytest.raises(KeyboardInterrupt):
            store.refresh(orders)
    assert summary(store) == (expected if stop_at == "cursor" else before)
    store.refresh(orders)
    assert summary(store) == expected


def test_only_touched_months_are_written(spark, scratch_dir):
    lay = Layers(spark, data_dir("odd"))
    store = sales_summary_table(spark, scratch_dir, lay.customers, lay.products)
    store.refresh(lay.raw.sales_orders)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{store.path}/**/*.parquet", recursive=True)}
    order = lay.orders.where("order_date is not null").orderBy("order_id").first()
    of_month = lay.orders.where(F.date_trunc("month", "order_date") == F.date_trunc("month", F.lit(order.order_date)))
    # Later copies without an amount take every order out of one month.
    later = lay.raw.sales_orders.join(of_month.select("order_id"), "order_id", "left_semi").withColumns(
        {"sales_amount": F.lit(0.0), "loaded_at": F.lit(dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))})
    store.refresh(later.select(*lay.raw.sales_orders.columns))
    month = {"sales_year": order.order_date.year, "sales_month": order.order_date.month}
    assert store.read().where(" and ".join(f"{c} = {v}" for c, v in month.items())).count() == 0
    left = {f for f, at in files.items() if os.path.exists(f) and os.stat(f).st_mtime_ns == at}
    folder = "/".join(f"{c}={v}" for c, v in month.items())
    assert left and not any(f"{folder}/" in f for f in left)


def test_copy_lands_only_new_rows(spark, scratch_dir):
    orders = RawTables(spark, data_dir("odd")).sales_orders
    target = order_copy_target(spark, scratch_dir)
    for day in ("2024-01-01", "2024-09-01", "2025-03-01", "2025-10-01", "2030-01-01"):
        incremental_copy(landed_before(orders, day), target)
    whole = order_copy_target(spark, scratch_dir + "-whole")
    incremental_copy(orders, whole)
    assert multiset(copied_orders(target)) == multiset(copied_orders(whole))
    assert target.rows(3).agg(F.min("loaded_at")).first()[0] >= target.rows(2).agg(F.max("loaded_at")).first()[0]
