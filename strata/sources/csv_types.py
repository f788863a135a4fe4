"""Column types of CSV text that comes without a schema, from all values of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import exact_sum
from strata.sources.lake import Lake

NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$|^[+-]?Infinity$"
WHOLE = r"^[+-]?[0-9]+$"
DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"


def _fits(column: str, pattern: str, type_name: str) -> Column:
    return F.col(column).rlike(pattern) & F.expr(f"try_cast(`{column}` as {type_name})").isNotNull()


def found_types(text: DataFrame) -> dict[str, str]:
    """The narrowest of bigint, double, timestamp and string that takes every non-null value of each text column.

    A date without a time of day stays text, and so does a column without values. One pass reads all columns.
    """
    tests = {"bigint": WHOLE, "double": NUMBER, "timestamp": DATE_AND_TIME}
    counts = [F.count(F.col(f"`{c}`")).alias(f"{k} filled") for k, c in enumerate(text.columns)]
    counts += [F.count_if(_fits(c, pattern, t)).alias(f"{k} {t}") for k, c in enumerate(text.columns) for t, pattern in tests.items()]
    found = text.agg(*counts).first().asDict()

    def narrowest(k: int) -> str:
        filled = found[f"{k} filled"]
        return next((t for t in tests if filled and found[f"{k} {t}"] == filled), "string")

    return {c: narrowest(k) for k, c in enumerate(text.columns)}


def typed(text: DataFrame) -> DataFrame:
    """Text columns cast to the types that their values have."""
    return text.select(*(F.col(f"`{c}`").cast(t).alias(c) for c, t in found_types(text).items()))


def land_typed(lake: Lake, rows: DataFrame, layer: str, name: str) -> list[tuple]:
    """Write a table; (table, column, type, non-null values, sum of finite numbers) of each column, taken while writing."""
    measures = {}
    for k, (column, type_name) in enumerate(rows.dtypes):
        value = F.col(f"`{column}`")
        measures[f"filled{k}"] = F.count(value)
        if type_name in ("bigint", "double"):
            number = value.cast("double")
            finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
            measures[f"total{k}"] = F.coalesce(exact_sum(F.when(finite, number)), F.lit(0.0))
    found = lake.write_measured(rows, layer, name, measures)
    return [(name, column, t, found[f"filled{k}"], found.get(f"total{k}")) for k, (column, t) in enumerate(rows.dtypes)]
