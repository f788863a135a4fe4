"""Stored tables that follow newly landed raw rows without a full rebuild.

Raw rows are kept as they land, in one folder for each batch. A batch may bring a newer copy of
an order or ticket that counted elsewhere before, so what it touches are the months or customers
of all copies of its keys. Only these are computed anew, from the newest copies, and
replaced in the stored table. The cursor moves last: a run that stops is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import is_positive_amount, parse_iso_date
from strata.operators.dedupe import repeat_marks, split_repeats
from strata.operators.joins import broadcast_if_small
from strata.plans import gold, silver
from strata.plans.refresh import GOLD
from strata.sources.lake import Lake
from strata.sources.landed import LandedRows, read_if_written
from strata.sources.raw import RAW_SCHEMAS

# Layer that notes which customers a batch touched.
TOUCHED = "touched"
MONTH = ["sales_year", "sales_month"]
ORDER_SCHEMA = (
    "order_id string, customer_id string, product_id string, order_date date, quantity int, discount_pct double, "
    "sales_amount double, channel string, source_system string, loaded_at timestamp"
)
SUMMARY_SCHEMA = (
    "geo string, sales_region string, country string, segment string, industry string, category string, "
    "total_sales double, active_customers bigint, order_count bigint, average_discount_pct double"
)


def conform_survivors(survivors: DataFrame) -> DataFrame:
    """Conformed orders from already-chosen survivors: typed, positive amounts only."""
    return silver.type_orders(survivors.select(*silver.ORDER_COLUMNS)).filter(is_positive_amount("sales_amount"))


def landed_since(raw: DataFrame, micros: int | None, column: str = "loaded_at") -> DataFrame:
    """Rows at or past the cursor, as a comparison with a timestamp that lets the scan skip files."""
    return raw if micros is None else raw.where(F.col(column) >= F.timestamp_micros(F.lit(micros)))


def latest_landing(raw: DataFrame, column: str = "loaded_at") -> int | None:
    """Largest landing time in microseconds since the epoch (exact, zone-free)."""
    return raw.agg(F.unix_micros(F.max(column)).alias("c")).first()["c"]


def matching(rows: DataFrame, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose columns hold one of ``values``; a null matches a null. ``left_anti`` gives all others."""
    named = values.select(*(F.col(c).alias(f"_{c}") for c in values.columns)).distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values.columns])
    return rows.join(named, same, how)


def touched(rows: DataFrame, batch: int, key: str, by: list[str], marks: DataFrame | None = None) -> DataFrame:
    """The values of ``by`` in any copy of the keys in a batch; ``rows`` have the number of their batch.

    Only repeated keys can have copies in other batches, so only these are looked up, and none if
    there is no other batch. ``marks`` are the ``repeat_marks`` of the keys, if they are known already.
    """
    rows = rows.select(key, *by, "batch")
    new = F.col("batch") == batch
    if rows.where(~new).isEmpty():
        return rows.select(*by).distinct()
    _, repeated = split_repeats(rows, [key], marks)
    copies = matching(repeated, repeated.where(new).select(key))
    return rows.where(new).select(*by).union(copies.select(*by)).distinct()


def of_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of the given customers if these are few, else all rows: totals are cheaper to pick than rows."""
    few = broadcast_if_small(customers)
    return rows if few is customers else matching(rows, few)


def with_month(raw_orders: DataFrame) -> DataFrame:
    return gold.with_calendar(raw_orders.withColumn("_day", parse_iso_date("order_date")), "_day").drop("_day")


class MonthlyTable:
    """A table derived from order lines and stored by year and month.

    ``derive`` turns conformed orders into rows that have ``sales_year`` and ``sales_month``. ``counted`` is a column
    that is never null in them: each stored month has one more row, of nulls, so that a month which loses all its
    orders is replaced as well.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, counted: str, derive: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = f"{root}/table"
        self.schema = schema
        self.counted = counted
        self.derive = derive
        self.landed = LandedRows(spark, f"{root}/orders", RAW_SCHEMAS["sales_orders"])

    def refresh(self, raw_orders: DataFrame) -> None:
        """Fold in rows at or past the stored cursor; the first refresh takes all rows."""
        batch, cursor = self.landed.position()
        self.apply(landed_since(raw_orders, cursor), batch)
        self.landed.finish(batch, latest_landing(self.landed.rows(batch)))

    def apply(self, raw_orders: DataFrame, batch: int) -> None:
        """Land a batch and replace the months it touches; the same batch again changes nothing."""
        self.landed.add(raw_orders.select(*silver.ORDER_COLUMNS), batch)
        marks = repeat_marks(self.landed.rows(), ["order_id"]).persist()
        # At most a row for each calendar month.
        found = touched(with_month(self.landed.numbered_rows()), batch, "order_id", MONTH, marks).collect()
        if found:
            self.replace_months(self.spark.createDataFrame(found, "sales_year int, sales_month int"), marks)
        marks.unpersist()

    def replace_months(self, months: DataFrame, marks: DataFrame) -> None:
        """Store the given months anew from the newest copies of all landed orders."""
        orders = matching(with_month(silver.surviving_orders(self.landed.rows(), marks)), F.broadcast(months))
        table = self.derive(conform_survivors(orders)).unionByName(months, allowMissingColumns=True)
        writer = table.hint("rebalance", *MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*MONTH).parquet(self.path)

    def read(self) -> DataFrame:
        rows = read_if_written(self.spark, self.path, f"{self.schema}, sales_year int, sales_month int")
        return rows.where(F.col(self.counted).isNotNull())


def conformed_orders_table(spark: SparkSession, root: str) -> MonthlyTable:
    return MonthlyTable(spark, root, ORDER_SCHEMA, "sales_amount", gold.with_calendar)


def sales_summary_table(spark: SparkSession, root: str, customers: DataFrame, products: DataFrame) -> MonthlyTable:
    """The monthly sales summary, kept current as order lines land."""
    return MonthlyTable(spark, root, SUMMARY_SCHEMA, "order_count",
                        lambda orders: gold.sales_summary_from_orders(orders, customers, products))


def replace_customers(lake: Lake, name: str, batch: int, customers: DataFrame, fresh: DataFrame) -> None:
    """Store a table's next version: rows of the given customers from ``fresh``, all others as they were."""
    version = f"{batch:020d}"
    if lake.current_version(GOLD, name, before=version) is not None:
        fresh = matching(lake.read(GOLD, name, before=version), customers, "left_anti").unionByName(fresh)
    lake.write(fresh, GOLD, name, version)


class CustomerProfileStore:
    """Customer profiles, kept current as order lines and tickets land."""

    def __init__(self, spark: SparkSession, root: str, customers: DataFrame):
        self.customers = customers
        self.lake = Lake(spark, root)
        self.orders = LandedRows(spark, f"{root}/orders", RAW_SCHEMAS["sales_orders"])
        self.tickets = LandedRows(spark, f"{root}/tickets", RAW_SCHEMAS["support_tickets"])

    def refresh(self, raw_orders: DataFrame, new_tickets: DataFrame) -> None:
        """Fold in orders at or past the stored cursor, and the given ticket rows."""
        batch, cursor = self.orders.position()
        self.orders.add(landed_since(raw_orders, cursor).select(*silver.ORDER_COLUMNS), batch)
        self.tickets.add(new_tickets.select(*silver.TICKET_COLUMNS), batch)
        who = self.customers.select("customer_id")
        if batch:
            buyers = touched(self.orders.numbered_rows(), batch, "order_id", ["customer_id"])
            askers = touched(self.tickets.numbered_rows(), batch, "ticket_id", ["customer_id"])
            self.lake.write(buyers.union(askers).distinct(), TOUCHED, "customers", f"{batch:020d}")
            who = self.lake.read(TOUCHED, "customers")
        fresh = gold.customer_360_from_silver(
            matching(self.customers, who),
            of_customers(silver.silver_orders(self.orders.rows()), who),
            of_customers(silver.silver_support_tickets(self.tickets.rows()), who),
        )
        replace_customers(self.lake, "customer_360", batch, who, fresh)
        self.orders.finish(batch, latest_landing(self.orders.rows(batch)))

    def read(self) -> DataFrame:
        return self.lake.read(GOLD, "customer_360")


def order_copy_target(spark: SparkSession, root: str) -> LandedRows:
    """A raw-layer copy of the order lines."""
    return LandedRows(spark, root, RAW_SCHEMAS["sales_orders"])


def incremental_copy(raw_rows: DataFrame, target: LandedRows) -> None:
    """Copy rows at or past the target's cursor.

    An empty target takes everything. Rows at exactly the cursor are read again,
    so a landing that shares the last cursor value is never missed.
    """
    batch, cursor = target.position()
    target.add(landed_since(raw_rows, cursor).select(*silver.ORDER_COLUMNS), batch)
    target.finish(batch, latest_landing(target.rows(batch)))


def copied_orders(target: LandedRows) -> DataFrame:
    """The copy's current rows: one for each ``order_id``, the newest landing."""
    return silver.surviving_orders(target.rows())
