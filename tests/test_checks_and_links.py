"""Schema checks against a brute-force reading, and ontology links on clean and dirty data."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from strata.jobs import aggregates, quality
from strata.plans import silver
from strata.sources.raw import RAW_TABLES, raw_columns, raw_path
from tests.conftest import data_dir


def _brute_unreadable(series, column: str) -> int:
    """Unreadable values counted outside Spark: pandas for dates, Arrow compute for money."""
    if column in {"created_date", "order_date", "opened_date", "closed_date"}:
        text = series.to_pandas().dropna().astype(str).str.strip()
        ok = text.str.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}")
        parsed = pd.to_datetime(text.where(ok), format="%Y-%m-%d", errors="coerce")
        return int((parsed.isna()).sum())
    if column in {"sales_amount", "list_price"}:
        return int(pc.sum(pc.or_(pc.is_nan(series), pc.is_inf(series))).as_py() or 0)
    return 0


def test_schema_report_matches_brute_force_with_missing_and_extra(spark, scratch_dir):
    raw_dir = os.path.join(scratch_dir, "raw")
    os.makedirs(raw_dir)
    for t in RAW_TABLES:
        if t == "owner_map":
            continue  # left out: a missing table
        shutil.copy(raw_path(data_dir("odd"), t), os.path.join(raw_dir, f"{t}.parquet"))
    tickets = pq.read_table(raw_path(data_dir("odd"), "support_tickets")).to_pandas()
    tickets = tickets.drop(columns=["closed_date"]).assign(extra_note="x")
    os.remove(os.path.join(raw_dir, "support_tickets.parquet"))
    tickets.to_parquet(os.path.join(raw_dir, "support_tickets.parquet"))

    got = {(r.table_name, r.column_name): r for r in quality.raw_schema_report(spark, raw_dir).collect()}
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        table = pq.read_table(path) if os.path.exists(path) else None
        frame = table.to_pandas() if table is not None else None
        for c in raw_columns(t):
            row = got[(t, c)]
            if frame is None or c not in frame.columns:
                assert (row.present, row.found_type, row.null_count, row.unreadable_count) == (False, None, 0, 0)
            else:
                assert row.present
                assert row.null_count == table.column(c).null_count, (t, c)
                assert row.unreadable_count == _brute_unreadable(table.column(c), c), (t, c)
    assert got[("support_tickets", "extra_note")].present
    assert got[("support_tickets", "extra_note")].found_type == "string"
    assert got[("sales_orders", "loaded_at")].found_type == "timestamp"


PROFILE = "customer_id string, region_id string, country string"
REGION = "region_id string, geo string, sales_region string, country string"


def test_hot_products_are_split_from_a_large_catalogue(spark, monkeypatch):
    monkeypatch.setattr(silver, "broadcast_if_small", lambda rows: rows)
    orders = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 'P-hot', concat('P-', id)) product_id").unionByName(
        spark.createDataFrame([(-1, None)], "id long, product_id string")
    )
    products = spark.createDataFrame([("P-hot", "a"), ("P-1", "b")], "product_id string, category string")
    found = silver.with_product(orders, products, ["category"])
    counts = {row.category: row["count"] for row in found.groupBy("category").count().collect()}
    assert counts == {"a": 1334, "b": 1, None: 2666}


def test_estimated_customers_read_no_products(spark):
    plan = aggregates.estimated_active_customers(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "product_name" not in plan.split("== Optimized Logical Plan ==")[1]
