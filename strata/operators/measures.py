"""The semantic model's measures: named aggregates on their home table.

A measure is evaluated on the table it belongs to; the two aggregate tables
have no relationship, so a grouping or filter column must exist on the home
table of every measure asked for. Two measures are defined as the model does,
not as their names suggest: ``active_customers`` adds up per-cell distinct
counts, and ``average_discount_pct`` is an unweighted mean of cell means.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import exact_mean, exact_sum, safe_ratio
from strata.functions.formats import COUNT, CURRENCY, DECIMAL, PERCENT
from strata.operators.policies import Principal, require_columns, view_as, visibility_by_principal

SALES_SUMMARY = "sales_summary"
CUSTOMER_360 = "customer_360"

Resolver = Callable[[str], Column]


@dataclass(frozen=True)
class Measure:
    name: str
    table: str
    style: str
    build: Callable[[Resolver], Column]

    def column(self, col: Resolver = F.col) -> Column:
        return self.build(col).alias(self.name)


def _sum_long(name: str) -> Callable[[Resolver], Column]:
    return lambda col: F.sum(col(name)).cast("bigint")


MEASURES: dict[str, Measure] = {
    m.name: m
    for m in [
        Measure("total_sales", SALES_SUMMARY, CURRENCY, lambda col: exact_sum(col("total_sales"))),
        Measure("active_customers", SALES_SUMMARY, COUNT, _sum_long("active_customers")),
        Measure("order_count", SALES_SUMMARY, COUNT, _sum_long("order_count")),
        Measure(
            "average_sales_per_customer", SALES_SUMMARY, CURRENCY,
            lambda col: safe_ratio(exact_sum(col("total_sales")), F.sum(col("active_customers"))),
        ),
        Measure(
            "average_discount_pct", SALES_SUMMARY, PERCENT,
            lambda col: exact_mean(col("average_discount_pct")),
        ),
        Measure("lifetime_sales", CUSTOMER_360, CURRENCY, lambda col: exact_sum(col("lifetime_sales"))),
        Measure("support_tickets", CUSTOMER_360, COUNT, _sum_long("support_ticket_count")),
        Measure(
            "average_satisfaction", CUSTOMER_360, DECIMAL,
            lambda col: exact_mean(col("average_satisfaction_score")),
        ),
        Measure("critical_tickets", CUSTOMER_360, COUNT, _sum_long("critical_ticket_count")),
        # customer_id is the profile table's key, so counting non-NULL ids counts
        # distinct customers without shuffling every id.
        Measure(
            "customer_count", CUSTOMER_360, COUNT,
            lambda col: F.count(col("customer_id")).cast("bigint"),
        ),
    ]
}
# Measure names in the model's order.
MEASURE_ORDER = list(MEASURES)


class MeasureGrainError(ValueError):
    """A grouping or filter column is not on the home table of a requested measure."""


def apply_filters(df: DataFrame, filters: Mapping[str, Sequence] | None) -> DataFrame:
    """Slicer filters: OR within a column, AND across columns.

    ``None`` among a column's values selects NULL. Comparison is exact.
    """
    for name, values in (filters or {}).items():
        if name not in df.columns:
            raise MeasureGrainError(f"filter column '{name}' is not on this table")
        vals = list(values)
        concrete = [v for v in vals if v is not None]
        cond = F.col(name).isin(concrete) if concrete else F.lit(False)
        if len(concrete) < len(vals):
            cond = cond | F.col(name).isNull()
        df = df.filter(cond)
    return df


def evaluate(
    tables: Mapping[str, DataFrame],
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
    reader: Principal | None = None,
) -> DataFrame:
    """Evaluate measures by dimensions under slicer filters.

    With a ``reader``, the profiles are first reduced to what this reader may see; a column
    that the reader is denied can then be neither grouped nor filtered by.

    With grouping columns, every measure must live on one table that has them.
    Without, measures from both tables come back in one row: the tables are
    stacked with prefixed columns and aggregated once, never joined.
    """
    if reader is not None and CUSTOMER_360 in tables:
        visible = view_as(tables[CUSTOMER_360], reader)
        require_columns(visible, [c for c in [*by, *(filters or {})] if c in tables[CUSTOMER_360].columns], reader)
        tables = {**tables, CUSTOMER_360: visible}
    chosen = [MEASURES[m] for m in measures]
    homes = sorted({m.table for m in chosen})
    if by or filters:
        if len(homes) != 1:
            raise MeasureGrainError(
                f"measures {list(measures)} live on {homes}; grouping or filtering needs one table"
            )
        df = tables[homes[0]]
        missing = [c for c in by if c not in df.columns]
        if missing:
            raise MeasureGrainError(f"grouping columns {missing} are not on table '{homes[0]}'")
        df = apply_filters(df, filters)
        aggs = [m.column() for m in chosen]
        return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    if len(homes) == 1:
        return tables[homes[0]].agg(*[m.column() for m in chosen])
    stacked = None
    for home in homes:
        df = tables[home]
        part = df.select(*[F.col(c).alias(f"{home}__{c}") for c in df.columns])
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=True)
    return stacked.agg(*[m.build(lambda c, h=m.table: F.col(f"{h}__{c}")).alias(m.name) for m in chosen])


def evaluate_for_readers(
    tables: Mapping[str, DataFrame], readers: Sequence[Principal], by: Sequence[str], measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Measures of both tables by dimension, as each reader gets them, in one pass over each table.

    The row policy covers the profiles; the sales summary is the same for everyone. A measure
    is NULL where its table has no visible row. Dimensions that a reader is denied are an error.
    """
    for reader in readers:
        require_columns(view_as(tables[CUSTOMER_360], reader), by, reader)
    home = {name: [MEASURES[m].column() for m in measures if MEASURES[m].table == name] for name in tables}
    visible = visibility_by_principal(tables[CUSTOMER_360], readers).withColumnRenamed("principal", "reader")
    profiles = visible.groupBy("reader", *by).agg(*home[CUSTOMER_360])
    names = F.array(*(F.lit(reader.name) for reader in readers))
    sales = tables[SALES_SUMMARY].groupBy(*by).agg(*home[SALES_SUMMARY]).withColumn("reader", F.explode(names))
    both = profiles.unionByName(sales, allowMissingColumns=True)
    return both.groupBy("reader", *by).agg(*(F.max(m).alias(m) for m in measures))
