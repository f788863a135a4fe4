"""Conformed to aggregate ("gold") tables.

Facts are aggregated per customer *before* they meet the customer table, so a
customer with many orders and tickets is never multiplied, and the shuffles
carry partial aggregates instead of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import exact_mean, exact_sum, integer_mean, sum_parts, total_of_parts
from strata.operators.joins import broadcast_if_small, lookup
from strata.plans.silver import CUSTOMER_COLUMNS, with_product

SUMMARY_KEYS = [
    "geo", "sales_region", "country", "segment", "industry", "category", "sales_year", "sales_month",
]
SUMMARY_COLUMNS = SUMMARY_KEYS + [
    "total_sales", "active_customers", "order_count", "average_discount_pct",
]
PROFILE_COLUMNS = CUSTOMER_COLUMNS + [
    "order_count", "lifetime_sales", "last_order_date",
    "support_ticket_count", "average_satisfaction_score", "critical_ticket_count",
]
# The one priority spelling that counts as critical; comparison is exact.
CRITICAL_PRIORITY = "Critical"


def with_calendar(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Add sales_year and sales_month (NULL when the date is NULL)."""
    return df.withColumns({
        "sales_year": F.year(date_col).cast("int"),
        "sales_month": F.month(date_col).cast("int"),
    })


# Partial sums carried between aggregation levels: the exact parts of sales and
# discount, order count and non-NULL discount count.
SALES_PARTS = ["_sales_whole", "_sales_fractions", "_sales_rest"]
DISCOUNT_PARTS = ["_discount_whole", "_discount_fractions", "_discount_rest"]
PARTIALS = [*SALES_PARTS, *DISCOUNT_PARTS, "_orders", "_discounts"]


def _row_partials() -> list:
    sales = zip(SALES_PARTS, sum_parts("sales_amount"))
    discounts = zip(DISCOUNT_PARTS, sum_parts("discount_pct"))
    return [F.sum(part).alias(name) for name, part in [*sales, *discounts]] + [
        F.count(F.lit(1)).alias("_orders"),
        F.count("discount_pct").alias("_discounts"),
    ]


def _merge_partials() -> list:
    return [F.sum(c).alias(c) for c in PARTIALS]


def _cells_from_partials(partials: DataFrame) -> DataFrame:
    """Finish the summary from per-(cell, customer) partial sums.

    One row per (cell, customer) makes ``count`` the distinct customer count of
    the cell.
    """
    return partials.groupBy(*SUMMARY_KEYS).agg(
        total_of_parts(*map(F.sum, SALES_PARTS)).alias("total_sales"),
        F.count(F.lit(1)).cast("bigint").alias("active_customers"),
        F.sum("_orders").cast("bigint").alias("order_count"),
        F.try_divide(total_of_parts(*map(F.sum, DISCOUNT_PARTS)), F.sum("_discounts").cast("double")).alias(
            "average_discount_pct"
        ),
    ).select(*SUMMARY_COLUMNS)


def sales_summary(customer_orders: DataFrame) -> DataFrame:
    """Monthly summary cells from the denormalised order fact.

    Two-level aggregation: first per (cell, customer), then per cell, so the
    distinct customer count needs no ``Expand`` and both shuffles carry partial
    aggregates. order_id is unique in the fact, so counting rows counts distinct
    orders.
    """
    rows = with_calendar(customer_orders)
    partials = rows.groupBy(*SUMMARY_KEYS, "customer_id").agg(*_row_partials())
    return _cells_from_partials(partials)


def month_totals(orders: DataFrame, per: str = "product_id") -> DataFrame:
    """Conformed orders summed per customer, product (or another column) and month, as partial sums."""
    return with_calendar(orders).groupBy("customer_id", per, "sales_year", "sales_month").agg(*_row_partials())


def customer_cells(totals: DataFrame, customers: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Partial sums per summary cell and customer, from ``month_totals`` per category, or per product with ``products``.

    A customer has one value of each attribute, so sums per customer, category and month are
    already those of the cells. The attributes are attached last, to keep the aggregated rows narrow,
    and the customers of a task are looked up in a hash table, so the sums need no sort.
    """
    cust = customers.select("customer_id", "geo", "sales_region", "country", "segment", "industry")
    if "category" not in totals.columns:
        by_customer = with_product(totals, products, ["category"]).repartition("customer_id")
        totals = by_customer.groupBy("customer_id", "category", "sales_year", "sales_month").agg(*_merge_partials())
    return lookup(totals, cust.hint("shuffle_hash"), "customer_id", "inner").select(*SUMMARY_KEYS, "customer_id", *PARTIALS)


def sales_summary_from_months(totals: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The monthly summary from ``month_totals``."""
    return _cells_from_partials(customer_cells(totals, customers, products))


def sales_summary_from_fact(customer_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The same summary from the order fact and the customers it was built with.

    Orders are summed per customer, category and month first. A customer with few orders a month
    leaves almost as many sums as orders, so these carry the customer's id in place of its attributes.
    """
    return _cells_from_partials(customer_cells(month_totals(customer_orders, "category"), customers))


def sales_summary_from_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The same summary straight from conformed orders, aggregating before joining.

    Orders are first reduced to one row per (customer, category, year, month), which
    collapses a heavy customer's many orders into a bounded number of rows before
    the join to customers, which then shuffles those partials. With a catalogue too large for every
    task, they are reduced per product and the joins shuffle those partials.
    """
    catalogue = products.select("product_id", "category")
    small = broadcast_if_small(catalogue)
    if small is catalogue:
        return sales_summary_from_months(month_totals(orders), customers, products)
    return sales_summary_from_months(month_totals(lookup(orders, small, "product_id"), "category"), customers, products)


def order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: order_count, lifetime_sales, last_order_date.

    order_id is unique in conformed orders, so a row count is the distinct order
    count and the aggregate needs a single shuffle of partial results.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
        exact_sum("sales_amount").alias("lifetime_sales"),
        F.max("order_date").alias("last_order_date"),
    )


def ticket_summary(tickets: DataFrame) -> DataFrame:
    """Per customer: ticket count, mean score (NULL if unscored), critical count.

    Open and closed tickets count alike; ticket_id is unique in conformed tickets.
    """
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("support_ticket_count"),
        integer_mean("satisfaction_score").alias("average_satisfaction_score"),
        F.count_if(F.col("priority") == F.lit(CRITICAL_PRIORITY)).cast("bigint").alias(
            "critical_ticket_count"
        ),
    )


def customer_360(customers: DataFrame, orders_by_customer: DataFrame, tickets_by_customer: DataFrame) -> DataFrame:
    """One profile per conformed customer with order and support totals attached.

    Both summaries are one row per customer, so the left joins keep exactly one
    row per customer. Only the four additive columns are zero-filled.
    """
    joined = lookup(lookup(customers.select(*CUSTOMER_COLUMNS), orders_by_customer, "customer_id"),
                    tickets_by_customer, "customer_id")
    filled = joined.fillna({
        "order_count": 0,
        "lifetime_sales": 0.0,
        "support_ticket_count": 0,
        "critical_ticket_count": 0,
    })
    return filled.select(*PROFILE_COLUMNS)


def customer_360_from_silver(customers: DataFrame, orders: DataFrame, tickets: DataFrame) -> DataFrame:
    return customer_360(customers, order_summary(orders), ticket_summary(tickets))


def executive_kpis(profiles: DataFrame) -> DataFrame:
    """Exactly one row over customer profiles, even when there are none.

    customer_id is unique in the profiles, so a non-NULL count is the distinct
    count. Satisfaction is the unweighted mean of per-customer means.
    """
    return profiles.agg(
        F.count("customer_id").cast("bigint").alias("total_customers"),
        exact_sum("lifetime_sales").alias("total_sales"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.sum("support_ticket_count").cast("bigint").alias("total_support_tickets"),
        exact_mean("average_satisfaction_score").alias("average_satisfaction_score"),
    )
