"""Publishing the report's data from stored aggregate tables, and SQL over them for one reader."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import exact_sum
from strata.operators.policies import Principal, view_as
from strata.plans import reports
from strata.plans.refresh import GOLD
from strata.session import RECOMMENDED_CONF, at_once
from strata.sources.lake import Lake

REPORTS = "reports"
STORED_TABLES = ("customer_360", "sales_summary", "executive_kpis")


def report_tables(ss: DataFrame, c360: DataFrame) -> dict[str, tuple[DataFrame, str | None]]:
    """Every visual's rows by table name, with the column whose total is audited."""
    return {
        "executive_summary": (reports.executive_summary(ss, c360), "total_sales"),
        "sales_by_region": (reports.sales_by_region(ss), "total_sales"),
        "sales_trend": (reports.sales_trend(ss), "total_sales"),
        "sales_by_segment_share": (reports.sales_by_segment_share(ss), "total_sales"),
        "customer_table": (reports.customer_table(c360), "lifetime_sales"),
        "lifetime_by_industry": (reports.lifetime_by(c360, "industry"), "lifetime_sales"),
        "lifetime_by_owner": (reports.lifetime_by(c360, "account_owner"), "lifetime_sales"),
        "slicer_values": (reports.slicer_values(c360), None),
        "tickets_by_industry": (reports.tickets_by(c360, "industry"), "support_tickets"),
        "support_detail": (reports.support_detail(c360), "support_ticket_count"),
    }


def publish_reports(lake: Lake) -> DataFrame:
    """Write every report table from one version of the stored aggregates; rows and total of each.

    A missing aggregate table is an error that names it, raised before anything is written.
    """
    tables = report_tables(*lake.read_together(GOLD, ["sales_summary", "customer_360"]))

    def write(name: str, table: DataFrame, measure: str | None) -> tuple[str, int, float | None]:
        totals = {"total": exact_sum(F.col(measure).cast("double"))} if measure else {}
        found = lake.write_measured(table, REPORTS, name, totals)
        return name, found["rows"], found.get("total")

    rows = at_once(lake.spark, [partial(write, name, *what) for name, what in tables.items()])
    return lake.spark.createDataFrame(rows, "table_name string, row_count bigint, total double")


def open_to_reader(lake: Lake, reader: Principal) -> SparkSession:
    """A session of the reader's own, whose SQL finds the three aggregate tables by name as this reader may see them.

    Profiles are reduced to the reader's rows, masks and columns; SQL that names a denied
    column fails. Sessions opened for others change nothing in it.
    """
    session = lake.spark.newSession()
    for setting in RECOMMENDED_CONF:
        session.conf.set(setting, lake.spark.conf.get(setting))
    for name, table in zip(STORED_TABLES, Lake(session, lake.root, lake.fmt).read_together(GOLD, STORED_TABLES), strict=True):
        (view_as(table, reader) if name == "customer_360" else table).createOrReplaceTempView(name)
    return session
