"""What customers were over time: their past states, who owned them, and how they keep buying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import exact_sum
from strata.operators.changes import CUSTOMER_IMAGE, DELETE, SNAPSHOT, change_entries, snapshot_state

MICROS_PER_DAY = 86_400_000_000


def customer_spans(snapshot: DataFrame, changes: DataFrame, image: Sequence[str] = tuple(CUSTOMER_IMAGE)) -> DataFrame:
    """Every state of every customer, deletes included, with the time from and to which it held.

    ``snapshot`` has one row per customer and is older than every change. Changes follow each
    other by sequence number, whatever the order they arrived in; repeated deliveries count once.
    """
    once = changes.dropDuplicates(["customer_id", "seq"])
    entries = change_entries(once, [*image, "commit_ts"]).withColumnRenamed("commit_ts", "valid_from")
    first = snapshot_state(snapshot, image).withColumns(
        {"seq": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")}
    )
    order = Window.partitionBy("customer_id").orderBy(F.col("seq").asc_nulls_first())
    following = F.lead("valid_from").over(order)
    return first.unionByName(entries).withColumn("valid_to", following)


def customer_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """States in which a customer existed; a delete ends the one before it and starts none."""
    states = customer_spans(snapshot, changes).where(F.col("op") != DELETE)
    return states.select(*CUSTOMER_IMAGE, "seq", "valid_from", "valid_to")


def owner_sales_credit(orders: DataFrame, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales by the owner of the account on the day of each order, beside sales by its owner now.

    Orders are summed per customer and day before they meet the customer's states, so a
    customer with many orders brings at most one row for each day.
    """
    daily = orders.groupBy("customer_id", "order_date").agg(
        exact_sum("sales_amount").alias("sales"), F.count(F.lit(1)).alias("orders")
    )
    spans = customer_spans(snapshot, changes, ["customer_id", "account_owner"])
    owner = F.when(F.col("op") != DELETE, F.col("account_owner"))
    spans = spans.select(
        "customer_id", owner.alias("account_owner"), (F.col("op") == SNAPSHOT).alias("first"),
        F.unix_micros("valid_from").alias("start"), F.unix_micros("valid_to").alias("end"),
    )
    midnight = F.unix_date("order_date").cast("bigint") * MICROS_PER_DAY
    held = F.col("at").isNotNull() & (F.col("first") | (F.col("start") <= F.col("at"))) & (F.col("end").isNull() | (F.col("at") < F.col("end")))
    days = daily.withColumn("at", midnight).alias("d")
    credited = days.join(spans.alias("s"), (F.col("d.customer_id") == F.col("s.customer_id")) & held, "left")
    present = spans.where("end is null").select("customer_id", "account_owner")
    held_now = daily.groupBy("customer_id").agg(exact_sum("sales").alias("sales"), F.sum("orders").alias("orders"))
    both = credited.select("account_owner", F.col("sales").alias("credited"), F.col("orders").alias("credited_n")).unionByName(
        held_now.join(present, "customer_id", "left").select(
            "account_owner", F.col("sales").alias("present"), F.col("orders").alias("present_n")
        ),
        allowMissingColumns=True,
    )

    def total(name: str) -> tuple:
        sales = F.coalesce(exact_sum(name), F.lit(0.0))
        return sales, F.coalesce(F.sum(f"{name}_n"), F.lit(0))

    (credit, credit_n), (now, now_n) = total("credited"), total("present")
    return both.groupBy("account_owner").agg(
        credit.alias("credited_sales"), credit_n.alias("credited_orders"),
        now.alias("present_sales"), now_n.alias("present_orders"),
    )


def customer_retention(known_orders: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of those customers order again, and for how much."""
    dated = known_orders.where("order_date is not null")
    monthly = dated.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        exact_sum("sales_amount").alias("sales")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first)
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), exact_sum("sales").alias("total_sales")
    )
    # Everyone of a cohort orders in its own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "total_sales",
    )
