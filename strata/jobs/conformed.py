"""Conformed-layer jobs: each reads the raw tables under ``raw_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.duckdb_sql import positive_sql, with_silver
from strata.jobs.layers import Layers
from strata.plans import silver
from strata.session import new_run_dir
from strata.sources.lake import Lake
from strata.sources.raw import RawTables


def conformed_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regions reference data, one row per region id."""
    return silver.silver_regions(RawTables(spark, raw_dir).regions)


def conformed_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product catalogue, one row per product id, price as double."""
    return silver.silver_products(RawTables(spark, raw_dir).products)


def conformed_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with title-cased names, typed dates and region geography."""
    raw = RawTables(spark, raw_dir)
    return silver.silver_customers(raw.customers, silver.silver_regions(raw.regions))


def conformed_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines: one surviving copy per order, typed, positive amounts only."""
    return silver.silver_orders(RawTables(spark, raw_dir).sales_orders)


def conformed_support_tickets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Support tickets, one row per ticket id, typed dates and score."""
    return silver.silver_support_tickets(RawTables(spark, raw_dir).support_tickets)


def conformed_customer_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The denormalised order fact."""
    return Layers(spark, raw_dir).customer_orders


def rejected_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the raw orders missing from the order fact to a quarantine table, with the reason, and read it back."""
    lay = Layers(spark, raw_dir)
    lake = Lake(spark, new_run_dir(spark, "rejected_orders"))
    lake.write(silver.order_rejects(lay.raw.sales_orders, lay.customers, lay.hot_customers), "quarantine", "orders")
    return lake.read("quarantine", "orders")


CONFORMED_REGIONS_SQL = with_silver("SELECT * FROM s_regions")
CONFORMED_PRODUCTS_SQL = with_silver("SELECT * FROM s_products")
CONFORMED_CUSTOMERS_SQL = with_silver("SELECT * FROM s_customers")
CONFORMED_ORDERS_SQL = with_silver("SELECT * FROM s_orders")
CONFORMED_SUPPORT_TICKETS_SQL = with_silver("SELECT * FROM s_tickets")
CONFORMED_CUSTOMER_ORDERS_SQL = with_silver("SELECT * FROM s_customer_orders")
REJECTED_ORDERS_SQL = with_silver(f"""
SELECT s.order_id, s.customer_id, s.sales_amount, n.copies,
  CASE WHEN NOT coalesce({positive_sql('s.sales_amount')}, false) THEN 'amount_not_positive'
       ELSE 'unknown_customer' END AS reason
FROM s_orders_survivor s
JOIN (SELECT order_id, count(*) AS copies FROM sales_orders GROUP BY order_id) n ON s.order_id = n.order_id
WHERE NOT coalesce({positive_sql('s.sales_amount')}, false)
   OR s.customer_id NOT IN (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL)
   OR s.customer_id IS NULL""")
