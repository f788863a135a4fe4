"""Change data: bring a keyed snapshot up to date with inserts, updates and deletes.

The state keeps, per key, the entry with the highest sequence number together
with its operation. Deletes stay in the state as markers, so a late, older
change for a deleted key loses to the delete instead of reviving the row; they
are hidden only when the state is read as a table. Applying the same change
twice, or changes in any arrival order, gives the same state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.dedupe import keep_first

DELETE = "D"
SNAPSHOT = "S"
# Image columns of the customer change feed, in table order.
CUSTOMER_IMAGE = [
    "customer_id", "customer_name", "segment", "industry", "region_id", "country", "account_owner",
    "created_date", "sensitivity_tier",
]


def snapshot_state(snapshot: DataFrame, image: Sequence[str], seq: str = "seq", op: str = "op") -> DataFrame:
    """Snapshot rows as state entries older than every change (sequence 0)."""
    return snapshot.select(*image, F.lit(SNAPSHOT).alias(op), F.lit(0).cast("bigint").alias(seq))


def change_entries(changes: DataFrame, image: Sequence[str], seq: str = "seq", op: str = "op") -> DataFrame:
    return changes.select(*image, F.col(op), F.col(seq).cast("bigint").alias(seq))


def merge_state(entries: DataFrame, keys: Sequence[str], seq: str = "seq", op: str = "op") -> DataFrame:
    """Per key, the entry with the highest sequence; a change beats a snapshot row at equal sequence.

    Entries equal in key and sequence are repeated deliveries of one change and
    are interchangeable.
    """
    order = [
        F.col(seq).desc_nulls_last(),
        F.when(F.col(op) == F.lit(SNAPSHOT), F.lit(1)).otherwise(F.lit(0)).asc(),
    ] + [F.col(c).asc_nulls_last() for c in entries.columns if c not in set(keys) | {seq, op}]
    return keep_first(entries, keys, order)


def visible_rows(state: DataFrame, image: Sequence[str], op: str = "op") -> DataFrame:
    """The table the state stands for: deleted keys removed, image columns only."""
    return state.filter(F.col(op) != F.lit(DELETE)).select(*image)


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], image: Sequence[str],
    seq: str = "seq", op: str = "op",
) -> DataFrame:
    """The snapshot brought up to date with the changes, as a table of image columns."""
    entries = snapshot_state(snapshot, image, seq, op).unionByName(change_entries(changes, image, seq, op))
    return visible_rows(merge_state(entries, keys, seq, op), image, op)


def change_activity(changes: DataFrame, keys: Sequence[str], seq: str = "seq", op: str = "op",
                    ts: str = "commit_ts") -> DataFrame:
    """Changes per commit day (UTC) and operation, repeated deliveries counted once.

    A change is identified by its key and sequence number; grouping on them first
    collapses repeated deliveries on the map side.
    """
    distinct = changes.groupBy(*keys, seq).agg(F.min(op).alias(op), F.min(ts).alias(ts))
    return distinct.groupBy(utc_date(ts).alias("commit_date"), F.col(op).alias("op")).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_distinct(*keys).cast("bigint").alias("customers"),
    )
