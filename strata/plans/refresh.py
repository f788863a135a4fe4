"""Whole-layer jobs: raw copy, conformed build, aggregate build and the full refresh.

Each job resolves all of its inputs before writing anything, so a missing input
fails the job by name and leaves every table as it was. Written tables are read
back before later steps use them, which cuts the lineage (a lost executor
recomputes from storage, not from raw) and keeps each step's plan small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strata.functions.columns import exact_sum
from strata.operators.joins import hashed_or_broadcast, hot_keys
from strata.plans import gold, silver
from strata.session import at_once, run_id
from strata.sources.csv_types import land_typed
from strata.sources.files import read_csv
from strata.sources.lake import Lake
from strata.sources.raw import RAW_TABLES, SOURCE_TABLES, RawTables
from strata.sources.seed import seed_dimensions, seed_raw_tables

RAW = "raw"
SILVER = "silver"
GOLD = "gold"
SILVER_TABLES = ["regions", "products", "customers", "orders", "support_tickets", "customer_orders"]
GOLD_TABLES = ["sales_summary", "customer_360", "executive_kpis"]


class StageFailedError(RuntimeError):
    """A refresh stage failed; later stages did not run."""


def counts_frame(spark: SparkSession, rows: Sequence[tuple[str, int]]) -> DataFrame:
    """A small (table_name, row_count) result built from per-table counts."""
    return spark.createDataFrame(list(rows), "table_name string, row_count bigint")


def copy_sources(spark: SparkSession, source_dir: str, lake: Lake,
                 tables: Sequence[str] = SOURCE_TABLES) -> list[tuple[str, int]]:
    """Full copy of each source table into the raw layer, unchanged, repeats kept."""
    src = RawTables(spark, source_dir)
    frames = {t: src[t] for t in tables}
    return list(zip(tables, at_once(spark, [partial(lake.write, frames[t], RAW, t) for t in tables]), strict=True))


def land_csv(spark: SparkSession, delivery: str, lake: Lake, tables: Sequence[str] = SOURCE_TABLES) -> DataFrame:
    """Land a delivery of CSV folders as raw tables, typed by their values; the type, fill and total of each column."""
    rows = [row for t in tables for row in land_typed(lake, read_csv(spark, f"{delivery}/{t}"), RAW, t)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, found_type string, filled bigint, total double"
    )


def build_silver(spark: SparkSession, raw: RawTables, lake: Lake) -> list[tuple[str, int]]:
    """Write the six conformed tables; returns (name, rows written) in write order."""
    inputs = {t: raw[t] for t in SOURCE_TABLES}
    rows: dict[str, int] = {}

    def write(name: str, table: Callable[[], DataFrame]) -> None:
        rows[name] = lake.write(table(), SILVER, name)

    def write_regions_and_customers() -> None:
        write("regions", lambda: silver.silver_regions(inputs["regions"]))
        write("customers", lambda: silver.silver_customers(inputs["customers"], lake.read(SILVER, "regions")))

    at_once(spark, [
        lambda: write("orders", lambda: silver.silver_orders(inputs["sales_orders"])),
        write_regions_and_customers,
        lambda: write("support_tickets", lambda: silver.silver_support_tickets(inputs["support_tickets"])),
        lambda: write("products", lambda: silver.silver_products(inputs["products"])),
    ])
    hot = hot_keys(lake.read(SILVER, "orders").select("customer_id"), "customer_id")
    write("customer_orders", lambda: silver.customer_orders(
        lake.read(SILVER, "orders"), hashed_or_broadcast(lake.read(SILVER, "customers")), lake.read(SILVER, "products"), hot))
    return [(t, rows[t]) for t in SILVER_TABLES]


def build_gold(lake: Lake) -> list[tuple[str, int]]:
    """Write the three aggregate tables from the conformed tables read back from storage."""
    needed = ["customer_orders", "customers", "orders", "support_tickets"]
    frames = {}
    for t in needed:
        frames[t] = lake.read(SILVER, t)
    version = run_id()

    def write_summary() -> list[int]:
        summary = gold.sales_summary_from_fact(frames["customer_orders"], frames["customers"])
        return [lake.write(summary, GOLD, "sales_summary", version)]

    def write_profiles_and_kpis() -> list[int]:
        profiles = gold.customer_360_from_silver(frames["customers"], frames["orders"], frames["support_tickets"])
        written = lake.write(profiles, GOLD, "customer_360", version)
        return [written, lake.write(gold.executive_kpis(lake.read(GOLD, "customer_360")), GOLD, "executive_kpis", version)]

    summary_rows, profile_rows = at_once(lake.spark, [write_summary, write_profiles_and_kpis])
    return list(zip(GOLD_TABLES, summary_rows + profile_rows, strict=True))


def run_stages(stages: Sequence[tuple[str, Callable[[], list[tuple[str, int]]]]]) -> list[tuple[str, int]]:
    """Run stages in order; the first failure stops the run and names its stage."""
    done: list[tuple[str, int]] = []
    for name, stage in stages:
        try:
            done.extend((f"{name}.{t}", n) for t, n in stage())
        except Exception as err:
            raise StageFailedError(f"stage '{name}' failed: {err}") from err
    return done


def full_refresh(spark: SparkSession, raw: RawTables, lake: Lake) -> list[tuple[str, int]]:
    """Conformed layer, then aggregate layer, in one job."""
    return run_stages([
        (SILVER, lambda: build_silver(spark, raw, lake)),
        (GOLD, lambda: build_gold(lake)),
    ])


def seeded_refresh(spark: SparkSession, lake: Lake, customers: int, orders: int, tickets: int, seed: int) -> DataFrame:
    """Fill a lake with invented raw tables, build both layers from them and sum up each layer.

    Returns a row for each layer with its customers, orders, support tickets and total sales. The
    invented data is clean, so the three agree.
    """

    def land() -> list[tuple[str, int]]:
        regions, products = seed_dimensions(spark, seed)
        tables = seed_raw_tables(spark, regions, products, customers, orders, tickets, seed)
        tables |= {"regions": regions, "products": products}
        return [(t, lake.write(tables[t], RAW, t)) for t in SOURCE_TABLES]

    run_stages([
        ("seed", land),
        (SILVER, lambda: build_silver(spark, {t: lake.read(RAW, t) for t in SOURCE_TABLES}, lake)),
        (GOLD, lambda: build_gold(lake)),
    ])
    rows = []
    for layer, table in ((RAW, "sales_orders"), (SILVER, "orders")):
        total = lake.read(layer, table).agg(exact_sum("sales_amount")).first()[0]
        rows.append((layer, lake.count(layer, "customers"), lake.count(layer, table), lake.count(layer, "support_tickets"), total))
    kpis = lake.read(GOLD, "executive_kpis").first()
    rows.append((GOLD, kpis.total_customers, kpis.total_orders, kpis.total_support_tickets, kpis.total_sales))
    return spark.createDataFrame(rows, "layer string, customers bigint, orders bigint, support_tickets bigint, total_sales double")


def audit_counts(spark: SparkSession, raw: RawTables, lake: Lake) -> DataFrame:
    """Row counts of every raw table and every written conformed and aggregate table."""
    rows = [(RAW, t, raw[t].count()) for t in RAW_TABLES]
    rows += [(SILVER, t, lake.count(SILVER, t)) for t in SILVER_TABLES if lake.exists(SILVER, t)]
    rows += [(GOLD, t, lake.count(GOLD, t)) for t in GOLD_TABLES if lake.exists(GOLD, t)]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")

