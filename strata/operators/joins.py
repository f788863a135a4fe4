"""Join helpers: lookups that never multiply rows, and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions at or under this many rows are shipped to every task instead of
# shuffling the large side. The check counts at most this many rows plus one.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast only after proving it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the join falls back to a shuffle join
    (which adaptive execution may still convert at run time from measured sizes).
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def hashed_or_broadcast(dim: DataFrame) -> DataFrame:
    """Mark ``dim`` so that a join with it never sorts the large side.

    A small one goes to every task. A larger one is shuffled and looked up in a hash table of each
    task's share, which has to fit in memory; use it for stored tables that are unique on the join key.
    """
    small = broadcast_if_small(dim)
    return dim.hint("shuffle_hash") if small is dim else small


def lookup(fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "left") -> DataFrame:
    """Attach dimension columns to each fact row; ``dim`` must be unique on ``on``.

    With a unique dimension a left lookup keeps the fact's row count exactly, and an
    inner lookup drops facts whose key is unknown.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return fact.join(dim, keys, how)


def hot_keys(df: DataFrame, key: str, partitions: int | None = None) -> list:
    """Key values holding more rows than half a shuffle partition's fair share.

    One aggregate over the key column, combined on the map side, so a hot key
    costs one partial row per task. At most ``2 * partitions`` keys can qualify,
    which bounds what a split join broadcasts.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.count()
    if total == 0:
        return []
    limit = total / (2 * parts)
    return [r[key] for r in counts.filter(F.col("_n") > F.lit(limit)).select(key).collect()]


def split_skewed_lookup(fact: DataFrame, dim: DataFrame, key: str, how: str, hot: Sequence) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys joined apart from the rest.

    ``dim`` must be unique on ``key``. Rows of hot keys join against a broadcast
    of just the hot keys' dimension rows (at most ``len(hot)`` rows), so no task
    receives a hot key's rows through a shuffle; all other rows take the normal
    shuffle join. NULL keys stay with the normal join, as do rows of keys that
    are not hot.
    """
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(list(hot))
    cold_rows = fact.filter(F.col(key).isNull() | ~is_hot)
    cold = cold_rows.join(dim.filter(~is_hot), key, how)
    hot_join = fact.filter(is_hot).join(F.broadcast(dim.filter(is_hot)), key, how)
    return cold.unionByName(hot_join)
