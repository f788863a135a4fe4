"""Conformed orders, the monthly summary and support totals kept current from raw streams.

Each micro-batch lands its raw rows under Spark's batch number and then stores the table with
what they touch replaced. A batch replayed after a failure or a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.incremental import (
    TOUCHED,
    conformed_orders_table,
    matching,
    of_customers,
    replace_customers,
    sales_summary_table,
    touched,
)
from strata.plans.refresh import GOLD
from strata.sources.lake import Lake
from strata.sources.landed import LandedRows
from strata.sources.raw import RAW_SCHEMAS
from strata.streaming.state import run_available

TICKET_SUMMARY = "customer_ticket_summary"


def stream_conformed_orders(spark: SparkSession, raw_orders: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep conformed orders current from a raw order stream; returns the stored table."""
    target = conformed_orders_table(spark, root)
    run_available(raw_orders, target.apply, checkpoint)
    return target.read().drop("sales_year", "sales_month")


def stream_sales_summary(spark: SparkSession, raw_orders: DataFrame, root: str, checkpoint: str,
                         customers: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the monthly sales summary current from a raw order stream; returns the stored summary.

    Late rows replace old months.
    """
    target = sales_summary_table(spark, root, customers, products)
    run_available(raw_orders, target.apply, checkpoint)
    return target.read().select(*gold.SUMMARY_COLUMNS)


def stream_ticket_summary(spark: SparkSession, raw_tickets: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep per-customer support totals current from a raw ticket stream; returns the stored totals.

    A later copy may move a ticket to another customer, so both are counted anew.
    """
    lake, landed = Lake(spark, root), LandedRows(spark, f"{root}/tickets", RAW_SCHEMAS["support_tickets"])

    def process(batch: DataFrame, batch_id: int) -> None:
        landed.add(batch.select(*silver.TICKET_COLUMNS), batch_id)
        who = touched(landed.numbered_rows(), batch_id, "ticket_id", ["customer_id"])
        lake.write(who, TOUCHED, "customers", f"{batch_id:020d}")
        who = lake.read(TOUCHED, "customers")
        current = of_customers(silver.silver_support_tickets(landed.rows()), who)
        replace_customers(lake, TICKET_SUMMARY, batch_id, who, matching(gold.ticket_summary(current), who))

    run_available(raw_tickets, process, checkpoint)
    if not lake.exists(GOLD, TICKET_SUMMARY):
        process(spark.createDataFrame([], RAW_SCHEMAS["support_tickets"]), 0)
    return lake.read(GOLD, TICKET_SUMMARY)
