"""Column expressions shared by the cleansing, aggregation and report layers.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar dates land as ISO text; a value is a date only when the trimmed text
# has this shape and names a real day.
ISO_DATE_PATTERN = "yyyy-M-d"

# Sums are kept in parts that add up to the same total in any order: whole units of
# amounts below WHOLE_LIMIT, and fractions counted in units of 1 / FRACTION_UNITS.
WHOLE_LIMIT = 2.0**40
FRACTION_UNITS = 2.0**24


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Date from trimmed ``yyyy-M-d`` text naming a real calendar day, else NULL."""
    return F.try_to_date(F.trim(col_of(c)), ISO_DATE_PATTERN)


def utc_date(c: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(c)) / F.lit(86400)).cast("int"))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest.

    Only the space character separates words, so ``o'neil mc-DONALD`` becomes
    ``O'neil Mc-donald``; runs of spaces are kept.
    """
    return F.initcap(col_of(c))


def to_int(c: str | Column) -> Column:
    """Integer value, NULL when the input does not fit or does not parse."""
    return col_of(c).try_cast("int")


def is_positive_amount(c: str | Column) -> Column:
    """True only for finite amounts above zero; NULL, NaN and infinities are false."""
    x = col_of(c)
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x > F.lit(0.0))
        & (x < F.lit(float("inf")))
    )


def sum_parts(c: str | Column) -> tuple[Column, Column, Column]:
    """A finite value split exactly into whole units, a count of fractions, and the rest.

    The first two are longs, so their sums do not depend on the order of rows. The rest
    is what they cannot hold: less than one fraction unit of an ordinary amount, or the
    whole of one at or above ``WHOLE_LIMIT``. No digit is lost: the parts add up to the value.
    """
    x = col_of(c)
    large = F.abs(x) >= F.lit(WHOLE_LIMIT)
    none = F.lit(0).cast("bigint")
    whole = F.when(large, none).otherwise(F.floor(x))
    fractions = F.when(large, none).otherwise(F.floor((x - F.floor(x)) * F.lit(FRACTION_UNITS)))
    return whole, fractions, x - whole - fractions / F.lit(FRACTION_UNITS)


def total_of_parts(whole: Column, fractions: Column, rest: Column) -> Column:
    """The double value of summed parts from ``sum_parts`` (NULL when there were none)."""
    return whole.cast("double") + (fractions.cast("double") / F.lit(FRACTION_UNITS) + rest)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column that does not depend on the order rows are added in.

    Double addition is not associative, so a plain ``sum`` can differ in its last
    bits between runs depending on how partial results are merged. Only amounts at or
    above ``WHOLE_LIMIT`` are still added that way. NULL when there are no values.
    Inputs must be finite (conformed amounts are).
    """
    return total_of_parts(*(F.sum(part) for part in sum_parts(c)))


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-NULL values, repeatable across runs; NULL when there are none."""
    x = col_of(c)
    return F.try_divide(exact_sum(x), F.count(x).cast("double"))


def integer_mean(c: str | Column) -> Column:
    """Mean of an integer column as double, exact since the sum is an integer."""
    x = col_of(c)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with NULL instead of an error when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def mask_prefix(c: str | Column, keep: int = 3, padding: str = "****") -> Column:
    """Partial mask: the first ``keep`` code points, then ``padding``.

    A value of ``keep`` characters or fewer shows the padding only; NULL stays NULL.
    """
    x = col_of(c)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.char_length(x) <= keep, F.lit(padding))
        .otherwise(F.concat(F.substring(x, 1, keep), F.lit(padding)))
    )


def key_text(*cols: str | Column) -> Column:
    """Text form of a possibly composite key: parts joined by ``|``, NULL as empty."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
