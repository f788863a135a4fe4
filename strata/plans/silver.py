"""Raw to conformed ("silver") tables.

Each function takes raw DataFrames and returns the conformed DataFrame; none of
them reads or writes storage. The order of steps inside each is part of the
meaning: survivors are chosen on raw values, then typed, then filtered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import is_positive_amount, parse_iso_date, title_case, to_int
from strata.operators.dedupe import dedupe, latest_first, split_repeats
from strata.operators.joins import broadcast_if_small, hot_keys, lookup, split_skewed_lookup

REGION_COLUMNS = ["region_id", "geo", "sales_region", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "list_price"]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "segment", "industry", "region_id", "geo",
    "sales_region", "country", "account_owner", "created_date", "sensitivity_tier",
]
ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "quantity", "discount_pct",
    "sales_amount", "channel", "source_system", "loaded_at",
]
TICKET_COLUMNS = [
    "ticket_id", "customer_id", "opened_date", "closed_date", "priority", "category",
    "satisfaction_score",
]
CUSTOMER_ORDER_COLUMNS = [
    "order_id", "order_date", "customer_id", "customer_name", "segment", "industry", "geo",
    "sales_region", "country", "account_owner", "sensitivity_tier", "product_id",
    "product_name", "category", "quantity", "discount_pct", "sales_amount", "channel",
    "source_system",
]
# Regions is a fixed reference file; it is broadcast once proven this small.
REGIONS_MAX_ROWS = 10_000


def silver_regions(raw_regions: DataFrame) -> DataFrame:
    """One row per region_id; values unchanged (no trimming or case change)."""
    return dedupe(raw_regions.select(*REGION_COLUMNS), ["region_id"]).select(*REGION_COLUMNS)


def silver_products(raw_products: DataFrame) -> DataFrame:
    """One row per product_id with list_price as double."""
    typed = raw_products.select(*PRODUCT_COLUMNS)
    return dedupe(typed, ["product_id"]).select(
        "product_id", "product_name", "category", F.col("list_price").cast("double").alias("list_price")
    )


def conform_customers(deduped: DataFrame, regions: DataFrame) -> DataFrame:
    """Title-case names, type creation dates and attach region geography.

    ``regions`` must be unique on region_id (a conformed regions table), so the
    lookup never multiplies customers. The customer's own country wins; the
    region's fills a NULL (an empty string is a value).
    """
    reg = broadcast_if_small(
        regions.select(
            "region_id", "geo", "sales_region", F.col("country").alias("_region_country")
        ),
        REGIONS_MAX_ROWS,
    )
    joined = lookup(deduped, reg, "region_id", "left")
    return joined.select(
        "customer_id",
        title_case("customer_name").alias("customer_name"),
        "segment",
        "industry",
        "region_id",
        "geo",
        "sales_region",
        F.coalesce(F.col("country"), F.col("_region_country")).alias("country"),
        "account_owner",
        parse_iso_date("created_date").alias("created_date"),
        "sensitivity_tier",
    )


def dedupe_customers(raw_customers: DataFrame) -> DataFrame:
    """One raw row per customer_id: the first by the other raw columns ascending."""
    cols = [
        "customer_id", "customer_name", "segment", "industry", "region_id", "country",
        "account_owner", "created_date", "sensitivity_tier",
    ]
    return dedupe(raw_customers.select(*cols), ["customer_id"])


def silver_customers(raw_customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Conformed customers; ``regions`` is the conformed regions table."""
    return conform_customers(dedupe_customers(raw_customers), regions)


def surviving_orders(raw_orders: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """One raw copy per order_id: latest loaded_at, ties by the other columns ascending.

    ``marks`` are the ``repeat_marks`` of the order ids, if they are known already.
    """
    once, repeated = split_repeats(raw_orders.select(*ORDER_COLUMNS), ["order_id"], marks)
    return once.unionByName(latest_first(repeated, ["order_id"], "loaded_at"))


def surviving_tickets(raw_tickets: DataFrame) -> DataFrame:
    """One raw copy per ticket_id: the first by the other columns ascending."""
    once, repeated = split_repeats(raw_tickets.select(*TICKET_COLUMNS), ["ticket_id"])
    return once.unionByName(dedupe(repeated, ["ticket_id"], hash_lead=True))


def type_orders(orders: DataFrame) -> DataFrame:
    """Typed order columns: date, int quantity, double discount and amount."""
    return orders.select(
        "order_id",
        "customer_id",
        "product_id",
        parse_iso_date("order_date").alias("order_date"),
        to_int("quantity").alias("quantity"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("sales_amount").cast("double").alias("sales_amount"),
        "channel",
        "source_system",
        "loaded_at",
    )


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """Dedupe, then type, then keep positive finite amounts, in that order.

    A surviving copy with a zero amount removes the order even when an older copy
    was positive. The amount filter cannot move below the dedupe window, because
    it is not on the window's key.
    """
    typed = type_orders(surviving_orders(raw_orders))
    return typed.filter(is_positive_amount("sales_amount"))


def silver_support_tickets(raw_tickets: DataFrame) -> DataFrame:
    """One row per ticket_id with typed dates and score; nothing else is filtered."""
    return surviving_tickets(raw_tickets).select(
        "ticket_id",
        "customer_id",
        parse_iso_date("opened_date").alias("opened_date"),
        parse_iso_date("closed_date").alias("closed_date"),
        "priority",
        "category",
        to_int("satisfaction_score").alias("satisfaction_score"),
    )


def known_orders(orders: DataFrame, customers: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Orders of known customers with the customer's attributes.

    ``customers`` is unique on its key, so no order is multiplied. Orders of
    ``hot_customers`` (customers holding a large share of all orders, see
    ``joins.hot_keys``) are joined against a broadcast of their own customer rows
    instead of being shuffled into one task.
    """
    cust = customers.select(
        "customer_id", "customer_name", "segment", "industry", "geo", "sales_region",
        "country", "account_owner", "sensitivity_tier",
    )
    return split_skewed_lookup(orders, cust, "customer_id", "inner", hot_customers or [])


def with_product(rows: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    """Attach product columns; an unknown product keeps the row with NULLs.

    The catalogue goes to every task once proven small. A larger one is joined by a shuffle
    with the rows of products that hold a large share of them split off.
    """
    prod = products.select("product_id", *columns)
    small = broadcast_if_small(prod)
    if small is not prod:
        return lookup(rows, small, "product_id", "left")
    return split_skewed_lookup(rows, prod, "product_id", "left", hot_keys(rows.select("product_id"), "product_id"))


def customer_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                    hot_customers: list | None = None) -> DataFrame:
    """Denormalised order fact: orders of known customers with product name and category."""
    joined = with_product(known_orders(orders, customers, hot_customers), products, ["product_name", "category"])
    return joined.select(*CUSTOMER_ORDER_COLUMNS)


def order_rejects(raw_orders: DataFrame, customers: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Raw orders that never reach the order fact, with the reason and copy count.

    The survivor is chosen as for conformed orders; ``copies`` counts every raw
    row of the order id and is computed in the same key window, so it costs no
    extra shuffle.
    """
    from pyspark.sql import Window

    rows = raw_orders.select(*ORDER_COLUMNS)
    # Same partitioning as the survivor window below, so both share one shuffle.
    w_all = Window.partitionBy(F.xxhash64("order_id"), "order_id")
    survivors = latest_first(rows.withColumn("_copies", F.count(F.lit(1)).over(w_all)), ["order_id"], "loaded_at")
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    flagged = split_skewed_lookup(survivors, known, "customer_id", "left", hot_customers or [])
    reason = F.when(~is_positive_amount("sales_amount"), F.lit("amount_not_positive")).when(
        F.col("_known").isNull(), F.lit("unknown_customer")
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "order_id",
            "customer_id",
            "sales_amount",
            F.col("_copies").cast("bigint").alias("copies"),
            "reason",
        )
    )
