"""File and database sources and sinks: CSV, fallbacks, external links, JDBC."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources.csv_types import typed
from strata.sources.raw import MissingTableError, is_missing_path_error

# Rows per INSERT batch when replacing a relational table.
JDBC_BATCH_ROWS = 500
# Rows per CSV file of a large table. Quoted values may hold line breaks, so a file is
# read by one task and must not grow with the table.
CSV_FILE_ROWS = 500_000
# CSV dialect: header line, NULL as an empty unquoted field, an empty string as
# a quoted empty field, quotes doubled inside quoted values, spaces kept.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field is NULL and a quoted one ("") is an empty
# string. The reader returns "" for both unless its null marker differs from
# the empty value, so the marker is a character that never occurs in text.
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0000",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header, replacing the folder's earlier contents.

    ``single_file`` funnels the rows through one task; use it only for small
    dimension tables, never for facts.
    """
    out = df.coalesce(1) if single_file else df
    most = 0 if single_file else CSV_FILE_ROWS
    out.write.mode("overwrite").option("maxRecordsPerFile", most).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV written by ``write_csv``. Without a schema, columns get the types that all their values have."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    return typed(reader.csv(path)) if schema is None else reader.schema(schema).csv(path)


def read_first_available(
    spark: SparkSession, table: str, candidates: Sequence[str], schema: StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Rows of the first candidate location that exists.

    Only a missing location is skipped; any other failure (a corrupt file, a
    schema mismatch) is raised. With no candidate present, the error names the
    table and every location tried.
    """
    for path in candidates:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(path)
        except AnalysisException as err:
            if is_missing_path_error(err):
                continue
            raise
    raise MissingTableError(f"table '{table}' not found in any of: {', '.join(candidates)}")


def link_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Expose files where they lie as a named table, without copying them.

    The name is a view over a path query; the view keeps only the query text, so
    every read lists the files again and sees files added or replaced since.
    Linking the same name again replaces the earlier definition.
    """
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {fmt}.`{quoted}`")
    return spark.table(name)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Drop, recreate and fill a relational table in batches of ``batch_rows`` rows.

    Overwrite mode drops the table first, so a rerun never keeps earlier rows; a
    failed batch fails the job.
    """
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_rows)).option("truncate", "false")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
