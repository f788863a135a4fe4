"""Jobs that write the lake: raw copy, layer builds, full refresh, audits and file exports.

Each run writes under a fresh folder in the session's shared checkpoint folder
(``spark.checkpoint.dir``) and returns a small result describing what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.duckdb_sql import with_gold, with_silver
from strata.jobs.governance import ANALYST
from strata.plans import publish, refresh
from strata.session import new_run_dir
from strata.sources import files
from strata.sources.lake import Lake
from strata.sources.raw import RAW_SCHEMAS, RawTables, raw_path
from strata.sources.seed import DEFAULT_SEED
from strata.streaming import mirror
from strata.streaming.state import read_stream

# Name under which the products files are exposed without copying.
LINKED_PRODUCTS = "raw_products_link"


def copy_raw_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full copy of the five source tables into a new lake's raw layer; rows written per table."""
    lake = Lake(spark, new_run_dir(spark, "raw_copy"))
    return refresh.counts_frame(spark, refresh.copy_sources(spark, raw_dir, lake))


def build_conformed_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the six conformed tables into a new lake; rows written per table."""
    lake = Lake(spark, new_run_dir(spark, "conformed_build"))
    return refresh.counts_frame(spark, refresh.build_silver(spark, RawTables(spark, raw_dir), lake))


def build_aggregate_layer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the conformed tables, read them back and write the three aggregate tables."""
    lake = Lake(spark, new_run_dir(spark, "aggregate_build"))
    refresh.build_silver(spark, RawTables(spark, raw_dir), lake)
    return refresh.counts_frame(spark, refresh.build_gold(lake))


def refresh_all_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed then aggregate layer in one job; rows per written table as layer.name."""
    lake = Lake(spark, new_run_dir(spark, "full_refresh"))
    return refresh.counts_frame(spark, refresh.full_refresh(spark, RawTables(spark, raw_dir), lake))


def audit_all_layers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refresh a new lake, then count the rows of every table in every layer."""
    raw = RawTables(spark, raw_dir)
    lake = Lake(spark, new_run_dir(spark, "row_count_audit"))
    refresh.full_refresh(spark, raw, lake)
    return refresh.audit_counts(spark, raw, lake)


def export_regions_csv(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write regions as one CSV file with a header and read the folder back as text."""
    out = f"{new_run_dir(spark, 'csv_export')}/regions"
    files.write_csv(RawTables(spark, raw_dir).regions, out, single_file=True)
    text_schema = ", ".join(f"{c.strip().split(' ')[0]} string" for c in RAW_SCHEMAS["regions"].split(","))
    return files.read_csv(spark, out, text_schema)


def regions_with_fallback(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Regions read from the first existing of a missing location and the raw table."""
    missing = f"{raw_dir.rstrip('/')}/landing-not-present/regions.parquet"
    return files.read_first_available(spark, "regions", [missing, raw_path(raw_dir, "regions")],
                                      RAW_SCHEMAS["regions"])


def linked_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products read through a named link over their files, with no copy."""
    return files.link_external(spark, LINKED_PRODUCTS, raw_path(raw_dir, "products"))


def published_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a lake, then write the data of every report visual from its aggregate tables."""
    lake = Lake(spark, new_run_dir(spark, "reports"))
    refresh.full_refresh(spark, RawTables(spark, raw_dir), lake)
    return publish.publish_reports(lake)


def analyst_industry_shares(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a lake and let an analyst ask in SQL how much each industry contributes."""
    lake = Lake(spark, new_run_dir(spark, "analyst_sql"))
    refresh.full_refresh(spark, RawTables(spark, raw_dir), lake)
    return publish.open_to_reader(lake, ANALYST).sql(INDUSTRY_SHARES_QUESTION)


def invented_lake(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fill an empty lake with invented rows, as many as the raw tables have keys, and sum up each layer built from them."""
    raw = RawTables(spark, raw_dir)
    keys = {"customers": "customer_id", "sales_orders": "order_id", "support_tickets": "ticket_id"}
    sizes = [raw[table].select(key).distinct().count() for table, key in keys.items()]
    return refresh.seeded_refresh(spark, Lake(spark, new_run_dir(spark, "invented_lake")), *sizes, seed=DEFAULT_SEED)


def production_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land all sources, mirror customers, build both layers and audit them; the profiles written."""
    run = new_run_dir(spark, "production")
    lake, sources = Lake(spark, run), RawTables(spark, raw_dir)
    landed = {"regions": files.link_external(spark, "raw_regions_link", raw_path(raw_dir, "regions"))}

    def land() -> list[tuple[str, int]]:
        counts = refresh.copy_sources(spark, raw_dir, lake, ["products", "sales_orders", "support_tickets"])
        landed.update({name: lake.read(refresh.RAW, name) for name, _ in counts})
        return counts

    def mirror_changes() -> list[tuple[str, int]]:
        feed = read_stream(spark, sources.path("customer_changes"), RAW_SCHEMAS["customer_changes"])
        mirror.mirror_customers(spark, sources.customers, feed, f"{run}/mirror", f"{run}/checkpoint")
        landed["customers"] = mirror.mirror_table(spark, f"{run}/mirror")
        return [("customers", landed["customers"].count())]

    counts = refresh.run_stages([
        ("landing", land),
        ("mirror", mirror_changes),
        (refresh.SILVER, lambda: refresh.build_silver(spark, landed, lake)),
        (refresh.GOLD, lambda: refresh.build_gold(lake)),
    ])
    lake.write(refresh.counts_frame(spark, counts), "audit", "row_counts")
    return lake.read(refresh.GOLD, "customer_360")


INDUSTRY_SHARES_QUESTION = """
WITH visible AS (
  SELECT industry, count(*) AS customers, sum(lifetime_sales) AS lifetime_sales FROM customer_360 GROUP BY industry),
sales AS (
  SELECT industry, sum(total_sales) AS total_sales FROM sales_summary WHERE country = 'United States' GROUP BY industry)
SELECT v.industry, v.customers, v.lifetime_sales, coalesce(s.total_sales, 0D) AS total_sales,
  try_divide(v.lifetime_sales, k.total_sales) AS share
FROM visible v LEFT JOIN sales s ON v.industry <=> s.industry JOIN executive_kpis k ON true"""

_COPY = ["regions", "products", "customers", "sales_orders", "support_tickets"]
COPY_RAW_LAYER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in _COPY)
_SILVER_VIEWS = {"regions": "s_regions", "products": "s_products", "customers": "s_customers", "orders": "s_orders",
                 "support_tickets": "s_tickets", "customer_orders": "s_customer_orders"}
_GOLD_VIEWS = {"sales_summary": "g_sales_summary", "customer_360": "g_customer_360"}


def _counts_sql(views: dict, prefix: str = "", layer: str | None = None) -> str:
    lead = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lead}'{prefix}{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {v}"
        for t, v in views.items())


BUILD_CONFORMED_LAYER_SQL = with_silver(_counts_sql(_SILVER_VIEWS))
BUILD_AGGREGATE_LAYER_SQL = with_gold(
    _counts_sql(_GOLD_VIEWS) + "\nUNION ALL\nSELECT 'executive_kpis', CAST(1 AS BIGINT)")
REFRESH_ALL_LAYERS_SQL = with_gold(
    _counts_sql(_SILVER_VIEWS, "silver.") + "\nUNION ALL\n" + _counts_sql(_GOLD_VIEWS, "gold.")
    + "\nUNION ALL\nSELECT 'gold.executive_kpis', CAST(1 AS BIGINT)")
AUDIT_ALL_LAYERS_SQL = with_gold(
    _counts_sql({t: t for t in _COPY + ["customer_changes", "owner_map"]}, layer="raw") + "\nUNION ALL\n"
    + _counts_sql(_SILVER_VIEWS, layer="silver") + "\nUNION ALL\n" + _counts_sql(_GOLD_VIEWS, layer="gold")
    + "\nUNION ALL\nSELECT 'gold', 'executive_kpis', CAST(1 AS BIGINT)")
EXPORT_REGIONS_CSV_SQL = "SELECT * FROM regions"
REGIONS_WITH_FALLBACK_SQL = "SELECT * FROM regions"
LINKED_PRODUCTS_SQL = "SELECT * FROM products"


def seeded_tables_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Generate synthetic tables sized from the products table and report their size and references.

    The generator gets the conformed regions and products; 50 customers per
    product, 23 orders and 4 tickets per customer. Each generated table reports
    its rows, distinct keys and references that point nowhere (always 0).
    """
    from pyspark.sql import functions as F

    from strata.plans import silver
    from strata.sources.seed import CUSTOMERS_PER_PRODUCT, seed_raw_tables

    raw = RawTables(spark, raw_dir)
    regions = silver.silver_regions(raw.regions)
    products = silver.silver_products(raw.products)
    tables = seed_raw_tables(spark, regions, products, CUSTOMERS_PER_PRODUCT * products.count())
    cust_ids = tables["customers"].select("customer_id")

    def report(name: str, key: str, refs: list[tuple[str, DataFrame, str]]) -> DataFrame:
        df = tables[name]
        orphan_cols = []
        for col, parent, pkey in refs:
            missing = df.select(col).join(parent.select(F.col(pkey).alias(col)), col, "left_anti")
            orphan_cols.append(missing.agg(F.count(F.lit(1)).alias("n")))
        counts = df.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys"))
        orphans = F.lit(0).cast("bigint")
        out = counts
        for i, o in enumerate(orphan_cols):
            out = out.unionByName(o.select(F.lit(None).cast("bigint").alias("row_count"),
                                           F.lit(None).cast("bigint").alias("distinct_keys"),
                                           F.col("n").alias(f"_o{i}")), allowMissingColumns=True)
        aggs = [F.max("row_count").alias("row_count"), F.max("distinct_keys").alias("distinct_keys")]
        for i in range(len(orphan_cols)):
            orphans = orphans + F.coalesce(F.max(f"_o{i}"), F.lit(0))
        return out.agg(*aggs, orphans.alias("orphan_references")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
            F.col("distinct_keys").cast("bigint"), F.col("orphan_references").cast("bigint"))

    parts = [
        report("customers", "customer_id", [("region_id", regions, "region_id")]),
        report("owner_map", "account_owner", []),
        report("sales_orders", "order_id", [("customer_id", cust_ids, "customer_id"),
                                            ("product_id", products, "product_id")]),
        report("support_tickets", "ticket_id", [("customer_id", cust_ids, "customer_id")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ANALYST_INDUSTRY_SHARES_SQL = with_gold("""
SELECT c.industry, count(*) AS customers, sum(c.lifetime_sales) AS lifetime_sales,
  coalesce((SELECT sum(total_sales) FROM g_sales_summary g WHERE g.industry IS NOT DISTINCT FROM c.industry
    AND g.country = 'United States'), 0.0) AS total_sales,
  sum(c.lifetime_sales) / nullif((SELECT sum(lifetime_sales) FROM g_customer_360), 0) AS share
FROM g_customer_360 c WHERE c.country = 'United States' GROUP BY c.industry""")
