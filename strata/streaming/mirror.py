"""One-way mirror of a customer table from an initial snapshot and a change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.changes import CUSTOMER_IMAGE, change_entries, merge_state, snapshot_state, visible_rows
from strata.plans.silver import dedupe_customers
from strata.sources.lake import Lake
from strata.streaming.state import run_available

MIRROR = "mirror"
CUSTOMERS = "customers"


def apply_batch(lake: Lake, changes: DataFrame, batch_id: int) -> None:
    """Store the mirror as it is after a micro-batch, from the version before it.

    The version is named by the batch, so a replayed batch writes the same table again.
    """
    version = f"{batch_id + 1:020d}"
    entries = lake.read(MIRROR, CUSTOMERS, before=version).unionByName(change_entries(changes, CUSTOMER_IMAGE))
    lake.write(merge_state(entries, ["customer_id"]), MIRROR, CUSTOMERS, version)


def mirror_customers(spark: SparkSession, snapshot: DataFrame, changes: DataFrame, root: str, checkpoint: str) -> Lake:
    """Load the snapshot once, then store the mirror anew after every available change micro-batch.

    The table keeps sequence numbers and delete markers, so a replayed batch or a late,
    older change cannot revive a deleted customer. Restarting with the same ``root`` and
    ``checkpoint`` resumes where the last run stopped, also where it stopped within the snapshot.
    """
    lake = Lake(spark, root)
    if not lake.exists(MIRROR, CUSTOMERS):
        lake.write(snapshot_state(dedupe_customers(snapshot), CUSTOMER_IMAGE), MIRROR, CUSTOMERS, f"{0:020d}")
    run_available(changes, lambda batch, batch_id: apply_batch(lake, batch, batch_id), checkpoint)
    return lake


def mirror_table(spark: SparkSession, root: str) -> DataFrame:
    """The mirrored customers: deleted customers hidden, nine image columns."""
    return visible_rows(Lake(spark, root).read(MIRROR, CUSTOMERS), CUSTOMER_IMAGE)
