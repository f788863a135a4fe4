"""Raw rows kept as they landed: one plain Parquet folder for each batch.

A batch that is written again replaces its own folder, so a repeated run or a replayed
micro-batch changes nothing. Which copy of a key holds is decided when the rows are read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.raw import is_missing_path_error


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of a Parquet folder, none if it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing_path_error(err):
            return spark.createDataFrame([], schema)
        raise


class LandedRows:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def add(self, rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/rows/batch={batch}")

    def rows(self, batch: int | None = None) -> DataFrame:
        """All landed rows, or those of one batch."""
        rows = self.numbered_rows()
        return (rows if batch is None else rows.where(F.col("batch") == batch)).drop("batch")

    def numbered_rows(self) -> DataFrame:
        """All landed rows with the number of their batch."""
        return read_if_written(self.spark, f"{self.root}/rows", f"{self.schema}, batch bigint")

    def position(self) -> tuple[int, int | None]:
        """Number of the next batch, and the cursor up to which finished batches have read the source."""
        done = read_if_written(self.spark, f"{self.root}/finished", "batch bigint, cursor bigint")
        last = done.agg(F.max("batch").alias("batch"), F.max("cursor").alias("cursor")).first()
        return (0 if last.batch is None else last.batch + 1), last.cursor

    def finish(self, batch: int, cursor: int | None) -> None:
        """Note that a batch is done. A run that stopped before this is repeated under the same number."""
        done = self.spark.createDataFrame([(batch, cursor)], "batch bigint, cursor bigint")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")
