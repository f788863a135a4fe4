"""Lazy conformed and aggregate tables derived from one raw folder.

``Layers`` derives them from raw tables and ``StoredLayers`` reads those that a lake
already holds; both have the same attributes, so a report runs on either.

Each attribute is a DataFrame plan built on first use; nothing runs until an
action. Jobs that answer a report or question compose these plans, so Catalyst
sees the whole query from raw scan to result and prunes unused columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.operators.joins import hot_keys
from strata.plans import gold, silver
from strata.plans.refresh import GOLD, SILVER
from strata.sources.lake import Lake
from strata.sources.raw import RawTables


class Layers:
    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)

    @cached_property
    def regions(self) -> DataFrame:
        return silver.silver_regions(self.raw.regions)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.raw.products)

    @cached_property
    def customers(self) -> DataFrame:
        return silver.silver_customers(self.raw.customers, self.regions)

    @cached_property
    def orders(self) -> DataFrame:
        return silver.silver_orders(self.raw.sales_orders)

    @cached_property
    def tickets(self) -> DataFrame:
        return silver.silver_support_tickets(self.raw.support_tickets)

    @cached_property
    def hot_customers(self) -> list:
        """Customers holding a large share of raw order lines, found from the key column alone."""
        return hot_keys(self.raw.sales_orders.select("customer_id"), "customer_id")

    @cached_property
    def known_orders(self) -> DataFrame:
        """Orders of known customers, without product columns."""
        return silver.known_orders(self.orders, self.customers, self.hot_customers)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return silver.customer_orders(self.orders, self.customers, self.products, self.hot_customers)

    @cached_property
    def sales_summary(self) -> DataFrame:
        return gold.sales_summary_from_orders(self.orders, self.customers, self.products)

    @cached_property
    def order_summary(self) -> DataFrame:
        return gold.order_summary(self.orders)

    @cached_property
    def ticket_summary(self) -> DataFrame:
        return gold.ticket_summary(self.tickets)

    @cached_property
    def customer_360(self) -> DataFrame:
        return gold.customer_360(self.customers, self.order_summary, self.ticket_summary)

    @cached_property
    def executive_kpis(self) -> DataFrame:
        return gold.executive_kpis(self.customer_360)


class StoredLayers:
    """The tables that a lake's builds wrote; each attribute stays at one version."""

    def __init__(self, lake: Lake):
        self.lake = lake

    @cached_property
    def regions(self) -> DataFrame:
        return self.lake.read(SILVER, "regions")

    @cached_property
    def products(self) -> DataFrame:
        return self.lake.read(SILVER, "products")

    @cached_property
    def customers(self) -> DataFrame:
        return self.lake.read(SILVER, "customers")

    @cached_property
    def orders(self) -> DataFrame:
        return self.lake.read(SILVER, "orders")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.lake.read(SILVER, "support_tickets")

    @cached_property
    def customer_orders(self) -> DataFrame:
        return self.lake.read(SILVER, "customer_orders")

    @cached_property
    def known_orders(self) -> DataFrame:
        return self.customer_orders

    @cached_property
    def sales_summary(self) -> DataFrame:
        return self.lake.read(GOLD, "sales_summary")

    @cached_property
    def customer_360(self) -> DataFrame:
        return self.lake.read(GOLD, "customer_360")

    @cached_property
    def executive_kpis(self) -> DataFrame:
        return self.lake.read(GOLD, "executive_kpis")
