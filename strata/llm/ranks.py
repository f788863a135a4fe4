"""Saved intermediate tables and positions in a sorted order, without ever sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import new_run_dir

# monotonically_increasing_id holds the partition above this many bits and the row's number below.
ROW_BITS = 33


def saved(rows: DataFrame, job: str) -> DataFrame:
    """Write rows to the session's shared folder and read them back.

    Later steps then start from the files, whichever executors are lost, and see the same
    rows each time.
    """
    folder = new_run_dir(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_positions(rows: DataFrame, name: str, *order: Column) -> DataFrame:
    """Add the position of each row, from 0, in the given order, as long column ``name``.

    The order is range-partitioned, so equal leading values may spread over many tasks.
    Rows that tie in all of ``order`` get neighbouring positions. The result is saved. Only
    one row count for each partition reaches the driver.
    """
    within = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = saved(within.withColumn(name, F.monotonically_increasing_id()), "positions")
    part = F.shiftrightunsigned(name, ROW_BITS)
    counts = numbered.groupBy(part.alias("part")).count().collect()
    before, total = [], 0
    for part_number, count in sorted((row.part, row["count"]) for row in counts):
        before.append((part_number, total - (part_number << ROW_BITS)))
        total += count
    shifts = rows.sparkSession.createDataFrame(before, "_part long, _shift long")
    placed = numbered.withColumn("_part", part).join(F.broadcast(shifts), "_part")
    return placed.withColumn(name, F.col(name) + F.col("_shift")).select(*numbered.columns)
