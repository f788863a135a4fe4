"""Repeatable synthetic raw tables of any size, with valid references.

Rows come from ``spark.range`` and every value is picked by hashing (seed, row
id, column tag), so the same seed gives the same rows however the work is
partitioned. Customers pick a region and orders a product from the given
regions and products tables; customer and owner ids are dense, so a pick is an
id computed from a hash, not a lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_small

# Value lists of the generated columns.
SEGMENTS = ["Enterprise", "Commercial", "SMB", "Public Sector"]
INDUSTRIES = ["Retail", "Financial Services", "Manufacturing", "Healthcare", "Technology", "Energy", "Education"]
TIERS = ["Public", "General", "Confidential"]
CHANNELS = ["Direct", "Partner", "Marketplace", "Web"]
SOURCE_SYSTEMS = ["erp-main", "webshop", "partner-hub"]
DISCOUNTS = [0.0, 0.0, 0.05, 0.10, 0.15]
PRIORITIES = ["Low", "Medium", "High", "Critical"]
TICKET_CATEGORIES = ["Access", "Performance", "Billing", "Data Quality", "Security"]
NAME_STEMS = ["North", "Blue", "Iron", "Silver", "Bright", "Cedar", "Harbor", "Summit", "Maple", "Atlas"]
NAME_SUFFIXES = ["Holdings", "Systems", "Supply", "Labs", "Group", "Partners", "Works", "Retail"]
PLACES = [("North America", "West", "United States"), ("North America", "East", "Canada"), ("EMEA", "North", "Norway"),
          ("Latin America", "South", "Chile"), ("APAC", "Central", "Japan")]
PRODUCT_CATEGORIES = ["Software", "Hardware", "Training", "Support", "Storage", "Network"]
# Dates span these years; closed tickets close within this many days.
FIRST_DAY = "2023-01-01"
DAY_SPAN = 3 * 365
MOST_DAYS_TO_CLOSE = 21
# Default sizes relative to the number of customers.
ORDERS_PER_CUSTOMER = 23
TICKETS_PER_CUSTOMER = 4
CUSTOMERS_PER_OWNER = 600
CUSTOMERS_PER_PRODUCT = 50
DEFAULT_SEED = 1


def pick(seed: int, tag: str, n: int | Column, *ids: Column) -> Column:
    """A repeatable index in [0, n) from hashing the seed, a column tag and row ids."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), *ids), n_col)


def choose(values: Sequence, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def padded_id(prefix: str, number: Column) -> Column:
    """An id such as ``O-000000000042`` for a number of at most 12 digits."""
    return F.concat(F.lit(prefix), F.lpad(number.cast("string"), 12, "0"))


def dense_index(df: DataFrame, key: str, index: str = "idx") -> DataFrame:
    """Number the distinct ``key`` values 0..n-1 in key order, without a single-task window.

    Keys are range-partitioned and sorted; per-partition counts (one small row
    per partition) give each partition its starting offset, and rows are
    numbered within their own partition. Everything stays in one lazy plan;
    range boundaries come from a seeded sample of the same input, so the
    numbering is the same if a branch is recomputed.
    """
    spark = df.sparkSession
    keys = df.select(key).distinct()
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = keys.repartitionByRange(parts, key).sortWithinPartitions(key).withColumn(
        "_pid", F.spark_partition_id())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: its offset is the number of keys in earlier partitions.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    w = Window.partitionBy("_pid").orderBy(key)
    return ranged.join(F.broadcast(offsets), "_pid").select(
        key, (F.col("_offset") + F.row_number().over(w) - 1).alias(index)
    )


def seed_dimensions(spark: SparkSession, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Small regions and products tables for a lake that has none."""
    regions = spark.createDataFrame(
        [(f"R-{k:03d}", *place) for k, place in enumerate(PLACES)],
        "region_id string, geo string, sales_region string, country string",
    )
    number = F.col("id")
    products = spark.range(len(PRODUCT_CATEGORIES)).select(
        F.format_string("P-%06d", number).alias("product_id"),
        F.concat_ws(" ", choose(NAME_STEMS, pick(seed, "product", len(NAME_STEMS), number)),
                    choose(PRODUCT_CATEGORIES, number)).alias("product_name"),
        choose(PRODUCT_CATEGORIES, number).alias("category"),
        (pick(seed, "price", 90_000, number) / 100.0 + 10).alias("list_price"),
    )
    return regions, products


def seed_raw_tables(spark: SparkSession, regions: DataFrame, products: DataFrame, customers: int,
                    orders: int | None = None, tickets: int | None = None,
                    seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Customers, owner map, orders and tickets referring to the given regions and products.

    Without ``orders`` or ``tickets`` their numbers follow from that of the customers.
    """
    orders = ORDERS_PER_CUSTOMER * customers if orders is None else orders
    tickets = TICKETS_PER_CUSTOMER * customers if tickets is None else tickets
    region_rows = regions.select("region_id", "country").dropDuplicates(["region_id"])
    region_idx = dense_index(region_rows, "region_id").join(region_rows, "region_id")
    n_regions = region_idx.count()
    product_rows = products.select("product_id", "list_price").dropDuplicates(["product_id"])
    product_idx = dense_index(product_rows, "product_id").join(product_rows, "product_id")
    n_products = product_idx.count()
    if n_regions == 0 or n_products == 0 or customers <= 0:
        raise ValueError("seeding needs at least one region, one product and one customer")
    n_owners = max(1, customers // CUSTOMERS_PER_OWNER)

    owner_map = spark.range(n_owners).select(
        F.format_string("Owner %05d", F.col("id")).alias("account_owner"),
        F.format_string("user%04d@corp.example", F.col("id")).alias("user_principal_name"),
    )

    cid = F.col("id")
    base_cust = spark.range(customers).select(
        cid,
        padded_id("C-", cid).alias("customer_id"),
        F.concat_ws(" ", choose(NAME_STEMS, pick(seed, "stem", len(NAME_STEMS), cid)),
                    choose(NAME_SUFFIXES, pick(seed, "suffix", len(NAME_SUFFIXES), cid))).alias("customer_name"),
        choose(SEGMENTS, pick(seed, "segment", len(SEGMENTS), cid)).alias("segment"),
        choose(INDUSTRIES, pick(seed, "industry", len(INDUSTRIES), cid)).alias("industry"),
        pick(seed, "region", n_regions, cid).alias("_region"),
        F.format_string("Owner %05d", pick(seed, "owner", n_owners, cid)).alias("account_owner"),
        F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), pick(seed, "created", DAY_SPAN, cid).cast("int")),
                      "yyyy-MM-dd").alias("created_date"),
        choose(TIERS, pick(seed, "tier", len(TIERS), cid)).alias("sensitivity_tier"),
    )
    regions_b = broadcast_if_small(region_idx.withColumnRenamed("idx", "_region"))
    customers_df = base_cust.join(regions_b, "_region").select(
        "customer_id", "customer_name", "segment", "industry", "region_id", "country", "account_owner",
        "created_date", "sensitivity_tier",
    )

    oid = F.col("id")
    day = pick(seed, "order_day", DAY_SPAN, oid).cast("int")
    order_base = spark.range(orders).select(
        oid,
        padded_id("O-", oid).alias("order_id"),
        padded_id("C-", pick(seed, "order_customer", customers, oid)).alias("customer_id"),
        pick(seed, "order_product", n_products, oid).alias("_product"),
        F.date_add(F.lit(FIRST_DAY).cast("date"), day).alias("_day"),
        (pick(seed, "quantity", 8, oid) + 1).alias("quantity"),
        choose(DISCOUNTS, pick(seed, "discount", len(DISCOUNTS), oid)).alias("discount_pct"),
        choose(CHANNELS, pick(seed, "channel", len(CHANNELS), oid)).alias("channel"),
        choose(SOURCE_SYSTEMS, pick(seed, "source", len(SOURCE_SYSTEMS), oid)).alias("source_system"),
        pick(seed, "landing", 86_400, oid).alias("_landing_s"),
    )
    products_b = broadcast_if_small(product_idx.withColumnRenamed("idx", "_product"))
    net = F.round(F.coalesce(F.col("list_price"), F.lit(0.0)) * F.col("quantity") * (1 - F.col("discount_pct")), 2)
    orders_df = order_base.join(products_b, "_product").select(
        "order_id", "customer_id", "product_id",
        F.col("_day").cast("string").alias("order_date"),
        F.col("quantity").cast("bigint").alias("quantity"),
        "discount_pct",
        net.alias("sales_amount"),
        "channel", "source_system",
        F.timestamp_seconds(F.unix_seconds(F.col("_day").cast("timestamp")) + F.col("_landing_s")).alias("loaded_at"),
    )

    tid = F.col("id")
    opened = F.date_add(F.lit(FIRST_DAY).cast("date"), pick(seed, "opened", DAY_SPAN, tid).cast("int"))
    is_open = pick(seed, "open", 100, tid) < 15
    close_after = (pick(seed, "close", MOST_DAYS_TO_CLOSE, tid) + 1).cast("int")
    tickets_df = spark.range(tickets).select(
        padded_id("T-", tid).alias("ticket_id"),
        padded_id("C-", pick(seed, "ticket_customer", customers, tid)).alias("customer_id"),
        F.date_format(opened, "yyyy-MM-dd").alias("opened_date"),
        F.when(is_open, F.lit(None).cast("string")).otherwise(
            F.date_format(F.date_add(opened, close_after), "yyyy-MM-dd")).alias("closed_date"),
        choose(PRIORITIES, pick(seed, "priority", len(PRIORITIES), tid)).alias("priority"),
        choose(TICKET_CATEGORIES, pick(seed, "category", len(TICKET_CATEGORIES), tid)).alias("category"),
        F.when(pick(seed, "scored", 100, tid) < 15, F.lit(None).cast("bigint")).otherwise(
            pick(seed, "score", 5, tid) + 1).alias("satisfaction_score"),
    )
    return {
        "owner_map": owner_map,
        "customers": customers_df,
        "sales_orders": orders_df,
        "support_tickets": tickets_df,
    }
