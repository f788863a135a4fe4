"""Data-quality checks the lake does not enforce: keys, required columns, references, schemas.

Every check aggregates before it shuffles: per-key counts are combined on the
map side, so a key or value that holds a large share of the rows costs one
partial row per task, not one shuffled row per input row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.functions.columns import parse_iso_date, utc_date

# Text columns holding ISO dates; other values are unreadable for the cleansing jobs.
DATE_TEXT_COLUMNS = frozenset({"created_date", "order_date", "opened_date", "closed_date"})
# Money columns whose NaN or infinite values the cleansing jobs cannot use.
MONEY_COLUMNS = frozenset({"sales_amount", "list_price"})


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Keys held by more than one row, with row and distinct-row counts.

    Keys are counted first; only rows of repeated keys are then compared as a whole
    (NULL equals NULL and NaN equals NaN in grouping).
    """
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    distinct = df.join(counts, F.col(key).eqNullSafe(F.col("_key"))).groupBy("_key", "_rows", *df.columns).count()
    per_key = distinct.groupBy("_key", "_rows").agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per_key.select(
        F.lit(table).alias("table_name"),
        F.col("_key").cast("string").alias("key_value"),
        F.col("_rows").cast("bigint").alias("row_count"),
        "distinct_rows",
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def duplicate_keys_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    return _union_all([duplicate_keys(tables[t], t, keys[t]) for t in keys])


def table_checks(df: DataFrame, table: str, key: str, required: Sequence[str]) -> DataFrame:
    """duplicate_key and not_null violations of one table from one aggregate.

    Rows are grouped by key with NULL counts per required column (map-side
    combined); the second aggregate sums them and counts distinct non-NULL keys.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
    )
    totals = per_key.agg(
        (F.sum("_rows") - F.count(key)).alias("dup"),
        *[F.sum(f"_null_{c}").alias(f"null_{c}") for c in required],
    )
    checks = [F.struct(F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("column_name"),
                       F.col("dup").alias("violations"))]
    checks += [
        F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                 F.col(f"null_{c}").alias("violations"))
        for c in required
    ]
    return totals.select(F.explode(F.array(*checks)).alias("c")).select(
        F.col("c.check_name").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("c.column_name").alias("column_name"),
        F.coalesce(F.col("c.violations"), F.lit(0)).cast("bigint").alias("violations"),
    )


def orphans(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` matches no ``parent_key`` value, as one check row.

    Child rows are counted per value before the anti join, so a heavily used value
    is one row in the join however many rows carry it.
    """
    per_value = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    missing = per_value.join(parents, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("orphan").alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "violations",
    )


def schema_check(
    spark: SparkSession, table: str, path: str, expected: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Expected versus found columns and types of one table, with NULL and unreadable counts.

    The found schema comes from file metadata; counts come from one aggregate over
    the present columns. A missing table reports every expected column absent.
    """
    from pyspark.errors import AnalysisException

    from strata.sources.raw import is_missing_path_error

    try:
        found = spark.read.format(fmt).load(path)
    except AnalysisException as err:
        if not is_missing_path_error(err):
            raise
        found = None
    found_types = {} if found is None else {f.name: f.dataType.simpleString() for f in found.schema.fields}
    names = [f.name for f in expected.fields] + [c for c in found_types if c not in expected.fieldNames()]
    present = [c for c in names if c in found_types]

    def unreadable(c: str):
        col = F.col(c)
        if c in DATE_TEXT_COLUMNS and found_types.get(c) == "string":
            return F.count_if(col.isNotNull() & parse_iso_date(col).isNull())
        if c in MONEY_COLUMNS and found_types.get(c) in ("double", "float"):
            return F.count_if(F.isnan(col) | (F.abs(col) == F.lit(float("inf"))))
        return F.lit(0)

    entries = []
    if present:
        counts = found.agg(*[
            F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), unreadable(c).alias("bad")).alias(f"_{i}")
            for i, c in enumerate(present)
        ])
        entries = [
            F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("present"),
                     F.lit(found_types[c]).alias("found_type"),
                     F.col(f"_{i}.nulls").cast("bigint").alias("null_count"),
                     F.col(f"_{i}.bad").cast("bigint").alias("unreadable_count"))
            for i, c in enumerate(present)
        ]
        base = counts
    else:
        base = spark.range(1)
    entries += [
        F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("present"),
                 F.lit(None).cast("string").alias("found_type"), F.lit(0).cast("bigint").alias("null_count"),
                 F.lit(0).cast("bigint").alias("unreadable_count"))
        for c in names if c not in found_types
    ]
    return base.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table_name"), "e.column_name", "e.present", "e.found_type", "e.null_count",
        "e.unreadable_count",
    )


def landing_lag(rows: DataFrame, date_col: str, landed_col: str, late_days: int) -> DataFrame:
    """Per month of a business date: rows, rows that landed ``late_days`` or more days late, largest lag.

    Rows whose date does not parse are left out (they have no month). Every
    landed copy counts, repeats included, since each one had to be loaded.
    """
    day = parse_iso_date(date_col)
    lag = F.datediff(utc_date(landed_col), day)
    dated = rows.select(day.alias("_day"), lag.alias("_lag")).filter(F.col("_day").isNotNull())
    return dated.groupBy(F.year("_day").cast("int").alias("order_year"),
                         F.month("_day").cast("int").alias("order_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("order_lines"),
        F.count_if(F.col("_lag") >= late_days).cast("bigint").alias("late_lines"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
