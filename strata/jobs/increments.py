"""Incremental refresh jobs: a first run on older rows, then a refresh that sees every row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import parse_iso_date
from strata.jobs.duckdb_sql import with_gold, with_silver
from strata.plans import gold, silver
from strata.plans.incremental import (
    CustomerProfileStore,
    copied_orders,
    incremental_copy,
    order_copy_target,
    sales_summary_table,
)
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.sources.raw import RawTables

# The first incremental copy loads rows landed before this instant.
COPY_FIRST_CUTOFF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
# The first summary and profile builds use rows landed (or tickets opened) before this.
REFRESH_FIRST_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _landed_before(cutoff: dt.datetime):
    return F.col("loaded_at") < F.lit(cutoff)


def upserted_order_copy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Copy orders landed before the first cutoff, then upsert everything at or past the cursor."""
    raw = RawTables(spark, raw_dir)
    target = order_copy_target(spark, f"{new_run_dir(spark, 'incremental_copy')}/raw/sales_orders")
    orders = raw.sales_orders
    incremental_copy(orders.filter(_landed_before(COPY_FIRST_CUTOFF)), target)
    incremental_copy(orders, target)
    return copied_orders(target)


def refreshed_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the monthly summary from older orders, then fold in what landed since."""
    raw = RawTables(spark, raw_dir)
    root = new_run_dir(spark, "summary_refresh")
    lake = Lake(spark, f"{root}/dims")
    lake.write(silver.silver_customers(raw.customers, silver.silver_regions(raw.regions)), "silver", "customers")
    lake.write(silver.silver_products(raw.products), "silver", "products")
    store = sales_summary_table(spark, root, lake.read("silver", "customers"), lake.read("silver", "products"))
    store.refresh(raw.sales_orders.filter(_landed_before(REFRESH_FIRST_CUTOFF)))
    store.refresh(raw.sales_orders)
    return store.read().select(*gold.SUMMARY_COLUMNS)


def refreshed_customer_profiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build profiles from older orders and tickets, then fold in what landed since."""
    raw = RawTables(spark, raw_dir)
    root = new_run_dir(spark, "profile_refresh")
    lake = Lake(spark, f"{root}/dims")
    lake.write(silver.silver_customers(raw.customers, silver.silver_regions(raw.regions)), "silver", "customers")
    store = CustomerProfileStore(spark, root, lake.read("silver", "customers"))
    opened = parse_iso_date("opened_date")
    first_day = F.lit(REFRESH_FIRST_CUTOFF.date())
    early_tickets = raw.support_tickets.filter(opened.isNull() | (opened < first_day))
    late_tickets = raw.support_tickets.filter(opened >= first_day)
    store.refresh(raw.sales_orders.filter(_landed_before(REFRESH_FIRST_CUTOFF)), early_tickets)
    store.refresh(raw.sales_orders, late_tickets)
    return store.read()


UPSERTED_ORDER_COPY_SQL = with_silver("SELECT * FROM s_orders_survivor")
REFRESHED_SALES_SUMMARY_SQL = with_gold("SELECT * FROM g_sales_summary")
REFRESHED_CUSTOMER_PROFILES_SQL = with_gold("SELECT * FROM g_customer_360")
