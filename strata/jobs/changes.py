"""Change-feed and streaming jobs over one raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.duckdb_sql import with_gold, with_silver
from strata.operators.changes import CUSTOMER_IMAGE, apply_changes, change_activity
from strata.plans import silver
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.sources.raw import RAW_SCHEMAS, RawTables
from strata.streaming import facts, mirror
from strata.streaming.state import read_stream


def customers_after_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The customer snapshot brought up to date with the change feed."""
    raw = RawTables(spark, raw_dir)
    return apply_changes(silver.dedupe_customers(raw.customers), raw.customer_changes, ["customer_id"],
                         CUSTOMER_IMAGE)


def conformed_customers_from_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the conformed customers table from the stored mirror and read it back."""
    regions = silver.silver_regions(RawTables(spark, raw_dir).regions)
    lake = Lake(spark, new_run_dir(spark, "customers_from_mirror"))
    lake.write(silver.silver_customers(mirrored_customers(spark, raw_dir), regions), "silver", "customers")
    return lake.read("silver", "customers")


def mirrored_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the streaming mirror over the change feed and return the mirrored table."""
    raw = RawTables(spark, raw_dir)
    run = new_run_dir(spark, "customer_mirror")
    changes = read_stream(spark, raw.path("customer_changes"), RAW_SCHEMAS["customer_changes"])
    mirror.mirror_customers(spark, raw.customers, changes, f"{run}/mirror", f"{run}/checkpoint")
    return mirror.mirror_table(spark, f"{run}/mirror")


def _orders_stream(spark: SparkSession, raw: RawTables) -> DataFrame:
    return read_stream(spark, raw.path("sales_orders"), RAW_SCHEMAS["sales_orders"])


def streamed_conformed_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed orders kept current from the raw orders read as a stream."""
    raw = RawTables(spark, raw_dir)
    run = new_run_dir(spark, "streaming_orders")
    return facts.stream_conformed_orders(spark, _orders_stream(spark, raw), f"{run}/store", f"{run}/checkpoint")


def streamed_sales_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The monthly sales summary kept current from the raw orders read as a stream."""
    raw = RawTables(spark, raw_dir)
    run = new_run_dir(spark, "streaming_sales_summary")
    lake = Lake(spark, f"{run}/dims")
    lake.write(silver.silver_customers(raw.customers, silver.silver_regions(raw.regions)), "silver", "customers")
    lake.write(silver.silver_products(raw.products), "silver", "products")
    return facts.stream_sales_summary(spark, _orders_stream(spark, raw), f"{run}/store", f"{run}/checkpoint",
                                      lake.read("silver", "customers"), lake.read("silver", "products"))


def streamed_ticket_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-customer support totals kept current from the raw tickets read as a stream."""
    raw = RawTables(spark, raw_dir)
    run = new_run_dir(spark, "streaming_tickets")
    tickets = read_stream(spark, raw.path("support_tickets"), RAW_SCHEMAS["support_tickets"])
    return facts.stream_ticket_summary(spark, tickets, f"{run}/store", f"{run}/checkpoint")


_IMAGE = ", ".join(CUSTOMER_IMAGE)
CUSTOMERS_AFTER_CHANGES_SQL = with_silver(f""",
entries AS (
  SELECT {_IMAGE}, 'S' AS op, CAST(0 AS BIGINT) AS seq, 1 AS snap FROM s_customers_raw
  UNION ALL
  SELECT {_IMAGE}, op, seq, 0 AS snap FROM customer_changes),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC, snap ASC) AS rn FROM entries)
SELECT {_IMAGE} FROM latest WHERE rn = 1 AND op <> 'D'""")
CONFORMED_CUSTOMERS_FROM_CHANGES_SQL = CUSTOMERS_AFTER_CHANGES_SQL.replace(
    f"SELECT {_IMAGE} FROM latest WHERE rn = 1 AND op <> 'D'",
    f"""SELECT c.customer_id, CASE WHEN c.customer_name IS NULL THEN NULL ELSE array_to_string(list_transform(
  string_split(lower(c.customer_name), ' '), lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END AS customer_name,
  c.segment, c.industry, c.region_id, r.geo, r.sales_region, coalesce(c.country, r.country) AS country,
  c.account_owner, CAST(try_strptime(trim(c.created_date), '%Y-%m-%d') AS DATE) AS created_date, c.sensitivity_tier
FROM (SELECT {_IMAGE} FROM latest WHERE rn = 1 AND op <> 'D') c LEFT JOIN s_regions r ON c.region_id = r.region_id""")
MIRRORED_CUSTOMERS_SQL = CUSTOMERS_AFTER_CHANGES_SQL
STREAMED_CONFORMED_ORDERS_SQL = with_silver("SELECT * FROM s_orders")
STREAMED_SALES_SUMMARY_SQL = with_gold("SELECT * FROM g_sales_summary")
STREAMED_TICKET_SUMMARY_SQL = with_gold("SELECT * FROM g_ticket_summary")


def mirror_change_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Changes in the customer feed per commit day and operation, repeated deliveries once.

    Watches the mirror's input: a day with no changes or a burst of deletes
    shows up before it reaches the conformed customers.
    """
    return change_activity(RawTables(spark, raw_dir).customer_changes, ["customer_id"])


MIRROR_CHANGE_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', commit_ts) AS DATE) AS commit_date, op, count(*) AS changes,
  count(DISTINCT customer_id) AS customers
FROM (SELECT customer_id, seq, min(op) AS op, min(commit_ts) AS commit_ts FROM customer_changes
      GROUP BY customer_id, seq)
GROUP BY 1, 2"""
