"""Checks and workloads for the teams that bill orders and answer tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.silver import with_product

# Amounts are kept to the cent.
PRICE_TOLERANCE = 0.01


def _usable(value: Column) -> Column:
    x = value.cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def order_price_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders whose amount is not list price times quantity less discount, or that can't be checked."""
    priced = with_product(orders, products, ["list_price"])
    known = _usable(F.col("list_price")) & _usable(F.col("quantity")) & _usable(F.col("discount_pct"))
    expected = F.when(known, F.col("list_price") * F.col("quantity") * (1 - F.col("discount_pct")))
    difference = F.col("sales_amount") - F.col("expected_amount")
    finding = (
        F.when(F.col("expected_amount").isNull(), "unpriced")
        .when(difference > PRICE_TOLERANCE, "over")
        .when(difference < -PRICE_TOLERANCE, "under")
    )
    found = priced.withColumn("expected_amount", expected).withColumn("finding", finding)
    return found.where("finding is not null").select(
        "order_id", "customer_id", "product_id", "sales_amount", "expected_amount", "finding"
    )


def support_backlog(tickets: DataFrame) -> DataFrame:
    """Tickets opened, closed and left open per category and month, and the mean days to close."""
    dated = tickets.where("opened_date is not null")
    closed = F.when(F.col("closed_date").isNotNull(), F.greatest("closed_date", "opened_date"))
    opened = dated.groupBy("category", F.trunc("opened_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("opened"))
    ended = dated.withColumn("_closed", closed).where("_closed is not null")
    ended = ended.groupBy("category", F.trunc("_closed", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("closed"), F.sum(F.datediff("_closed", "opened_date")).alias("_days")
    )
    months = opened.unionByName(ended, allowMissingColumns=True).groupBy("category", "month").agg(
        F.coalesce(F.sum("opened"), F.lit(0)).alias("opened"),
        F.coalesce(F.sum("closed"), F.lit(0)).alias("closed"),
        F.sum("_days").alias("_days"),
    )
    so_far = Window.partitionBy("category").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.select(
        "category", "month", "opened", "closed",
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_at_end"),
        F.try_divide(F.col("_days").cast("double"), F.col("closed").cast("double")).alias("average_days_to_close"),
    )
