"""Types of CSV columns follow from all their values."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.plans.refresh import land_csv
from strata.sources.files import read_csv, write_csv
from strata.sources.lake import Lake

ROWS = [
    ("1", "1", "1.5", "2024-01-02", "2024-01-02T03:04:05.000006Z", "", None, "7d"),
    ("-20", "9223372036854775808", "NaN", "2024-01-03", None, "5", None, "1"),
    (None, "3", "-Infinity", None, "2024-02-02T00:00:00.000000Z", "6", None, "2"),
    ("4", "2e3", "-2", "x", "2024-02-02T00:00:00.000000Z", None, None, "3"),
]
NAMES = ["whole", "large", "real", "day", "time", "gap", "none", "suffix"]
TYPES = ["bigint", "double", "double", "string", "timestamp", "string", "string", "string"]


def test_numbers_and_times_come_back_typed(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in NAMES))
    write_csv(rows, f"{scratch_dir}/delivery/table")
    back = read_csv(spark, f"{scratch_dir}/delivery/table")
    assert back.dtypes == list(zip(NAMES, TYPES))
    assert sorted(row.whole for row in back.where("whole is not null").collect()) == [-20, 1, 4]
    assert back.agg(F.unix_micros(F.min("time"))).first()[0] % 1_000_000 == 6
    found = {row.column_name: row for row in land_csv(spark, f"{scratch_dir}/delivery", Lake(spark, f"{scratch_dir}/lake"), ["table"]).collect()}
    assert [found[c].found_type for c in NAMES] == TYPES
    assert [found[c].filled for c in NAMES] == [3, 4, 4, 3, 3, 3, 0, 4]
    assert (found["whole"].total, found["real"].total, found["day"].total) == (-15.0, -0.5, None)
