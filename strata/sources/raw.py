"""The raw (landing) layer: table names, declared schemas and scans.

Raw tables are read with their declared schema, never inferred, so a scan costs
no extra pass and a drifted file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

# Declared columns and types of every raw table, in table order.
RAW_SCHEMAS: dict[str, str] = {
    "regions": "region_id string, geo string, sales_region string, country string",
    "products": "product_id string, product_name string, category string, list_price double",
    "owner_map": "account_owner string, user_principal_name string",
    "customers": (
        "customer_id string, customer_name string, segment string, industry string, "
        "region_id string, country string, account_owner string, created_date string, "
        "sensitivity_tier string"
    ),
    "sales_orders": (
        "order_id string, customer_id string, product_id string, order_date string, "
        "quantity bigint, discount_pct double, sales_amount double, channel string, "
        "source_system string, loaded_at timestamp"
    ),
    "support_tickets": (
        "ticket_id string, customer_id string, opened_date string, closed_date string, "
        "priority string, category string, satisfaction_score bigint"
    ),
    "customer_changes": (
        "customer_id string, customer_name string, segment string, industry string, "
        "region_id string, country string, account_owner string, created_date string, "
        "sensitivity_tier string, op string, seq bigint, commit_ts timestamp"
    ),
}

# The five tables copied from the operational sources, in load order.
SOURCE_TABLES = ["regions", "products", "customers", "sales_orders", "support_tickets"]
# Every raw table of the lake.
RAW_TABLES = SOURCE_TABLES + ["customer_changes", "owner_map"]


class MissingTableError(RuntimeError):
    """A table a job needs does not exist where it was looked for."""


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS[name])


def raw_columns(name: str) -> list[str]:
    """Declared column names of a raw table, in table order (no session needed)."""
    return [part.strip().split(" ")[0] for part in RAW_SCHEMAS[name].split(",")]


def raw_path(raw_dir: str, name: str) -> str:
    """Location of a raw table: ``<raw_dir>/<name>.parquet`` (a file or a folder)."""
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def is_missing_path_error(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw table with its declared schema; a missing table raises an error naming it."""
    path = raw_path(raw_dir, name)
    try:
        return spark.read.format(fmt).schema(raw_schema(name)).load(path)
    except AnalysisException as err:
        if is_missing_path_error(err):
            raise MissingTableError(f"raw table '{name}' not found at {path}") from err
        raise


class RawTables:
    """Lazy accessor for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self[name]
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return raw_path(self.raw_dir, name)
