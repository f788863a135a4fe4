"""Display formats of the semantic model's measures, as Spark expressions.

Values are rounded before formatting (``format_number`` alone rounds halves to
even); Spark's ``round`` rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.columns import col_of

# The four display styles the model declares for its measures.
CURRENCY = "currency"
COUNT = "count"
PERCENT = "percent"
DECIMAL = "decimal"


def format_currency(c: str | Column) -> Column:
    """Whole dollars with grouped digits; negatives in parentheses: ``($1,234)``."""
    r = F.round(col_of(c).cast("double"), 0)
    digits = F.format_number(F.abs(r), 0)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(
        r < 0, F.concat(F.lit("($"), digits, F.lit(")"))
    ).otherwise(F.concat(F.lit("$"), digits))


def format_count(c: str | Column) -> Column:
    """Grouped integer digits: ``41,851``."""
    return F.format_number(F.round(col_of(c).cast("double"), 0), 0)


def format_percent(c: str | Column) -> Column:
    """A fraction shown as a percent with one decimal: ``0.075`` gives ``7.5%``."""
    r = F.round(col_of(c).cast("double") * 100, 1)
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_number(r, 1), F.lit("%"))
    )


def format_decimal(c: str | Column) -> Column:
    """One decimal: ``3.0``."""
    return F.format_number(F.round(col_of(c).cast("double"), 1), 1)


def format_measure(c: str | Column, style: str) -> Column:
    formatters = {
        CURRENCY: format_currency,
        COUNT: format_count,
        PERCENT: format_percent,
        DECIMAL: format_decimal,
    }
    if style not in formatters:
        raise ValueError(f"unknown display style {style!r}")
    return formatters[style](c)
