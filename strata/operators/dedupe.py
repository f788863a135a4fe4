"""Keep one row per business key, with a repeatable choice of survivor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Repeated keys are marked in at most this many longs of 64 marks each, so that the marks fit in every task.
MARK_WORDS = 1 << 20
# Keys counted in one task, which bounds its memory however large the table is.
KEYS_PER_TASK = 1 << 19


def ascending_rest(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last order on every column not in ``exclude``, in table order.

    Spark sorts NaN above every number, so NaN comes after numbers and before NULL.
    """
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(exclude)]


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], hash_lead: bool = False) -> DataFrame:
    """One row per ``keys``: the first in ``order_by``; exact repeats collapse.

    Uses ``row_number`` over a key window, which Spark plans with a group limit
    applied before the shuffle, so repeated copies are cut on the map side. NULL
    keys form one group.

    ``hash_lead`` puts a hash of the keys first in the window's sort. Spark's
    sorter compares fixed-size key prefixes before whole values; identifiers with
    a long shared prefix (``O-000000...``) defeat it, a hash does not. Use it when
    the output's partitioning by the plain keys is not reused downstream.
    """
    lead = [F.xxhash64(*keys)] if hash_lead else []
    w = Window.partitionBy(*lead, *keys).orderBy(*order_by)
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def _mark(hashed: Column) -> tuple[Column, Column]:
    """The long and the bit in it that stand for a hashed key."""
    return hashed.bitwiseAND(F.lit(MARK_WORDS - 1)), F.shiftrightunsigned(hashed, 58).cast("int")


def repeat_marks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A small table of marks for keys that occur more than once, for ``split_repeats``.

    Only a hash of the key is shuffled, to as many tasks as the number of rows asks for.
    """
    hashes = df.select(F.xxhash64(*keys).alias("_key"))
    hashes = hashes.repartition(1 + df.count() // KEYS_PER_TASK, "_key")
    word, bit = _mark(F.col("_key"))
    repeated = hashes.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return repeated.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))


def split_repeats(df: DataFrame, keys: Sequence[str], marks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose key certainly occurs once, and all others.

    A key that shares its mark with a repeated key counts as repeated, so all copies of a key are always in the
    second part. Use it for large tables with few repeats. ``df`` is read several times and must give the same rows.
    ``marks`` are those of ``repeat_marks`` for the same rows, if they are known already.
    """
    if marks is None:
        marks = repeat_marks(df, keys)
    word, bit = _mark(F.xxhash64(*keys))
    marked = df.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left")
    again = F.coalesce(F.getbit("_marks", F.col("_bit")), F.lit(0)) == 1
    return marked.where(~again).select(*df.columns), marked.where(again).select(*df.columns)


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None,
           hash_lead: bool = False) -> DataFrame:
    """One row per key: first by ``order_by``, then by all remaining columns ascending."""
    lead = list(order_by or [])
    return keep_first(df, keys, lead + ascending_rest(df, list(keys)), hash_lead)


def latest_first(df: DataFrame, keys: Sequence[str], newest: str, hash_lead: bool = True) -> DataFrame:
    """One row per key: the latest ``newest`` value, ties by the other columns ascending."""
    order = [F.col(newest).desc_nulls_last()] + ascending_rest(df, list(keys) + [newest])
    return keep_first(df, keys, order, hash_lead)
