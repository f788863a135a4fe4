"""Lake tables stored as versions with an append-only commit log.

A table lives at ``<root>/<layer>/<name>``. Each write goes to a new version
folder and becomes current only when its id and row count are appended to ``_commits``; a
reader takes the highest committed id. A failed or interrupted write therefore
never leaves a half-replaced table: readers keep seeing the previous version.
Nothing is deleted, so the previous version also stays readable for audits.

Parquet has no transaction log or MERGE, which is why the commit is a separate,
append-only step rather than an in-place overwrite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.session import run_id
from strata.sources.raw import MissingTableError, is_missing_path_error


class Lake:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commits(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_commits"

    def version_dir(self, layer: str, name: str, version: str) -> str:
        return f"{self.table_dir(layer, name)}/v={version}"

    def _newest(self, layer: str, name: str, before: str | None = None) -> tuple[str, int] | None:
        """Highest committed version id (below ``before`` if given) with its number of rows."""
        try:
            commits = self.spark.read.text(self._commits(layer, name))
            if before is not None:
                commits = commits.filter(F.col("value") < F.lit(before))
            row = commits.agg(F.max("value").alias("v")).first()
        except AnalysisException as err:
            if is_missing_path_error(err):
                return None
            raise
        if row is None or row["v"] is None:
            return None
        version, rows = row["v"].split(" ")
        return version, int(rows)

    def current_version(self, layer: str, name: str, before: str | None = None) -> str | None:
        """Highest committed version id (below ``before`` if given), or None if there is none."""
        found = self._newest(layer, name, before)
        return found and found[0]

    def exists(self, layer: str, name: str) -> bool:
        return self.current_version(layer, name) is not None

    def read(self, layer: str, name: str, before: str | None = None) -> DataFrame:
        version = self.current_version(layer, name, before)
        if version is None:
            raise MissingTableError(f"{layer} table '{name}' not found under {self.root}")
        return self.spark.read.format(self.fmt).load(self.version_dir(layer, name, version))

    def read_together(self, layer: str, names: Sequence[str]) -> list[DataFrame]:
        """Tables of one build, also while a later build is replacing them one by one."""
        newest = [self.current_version(layer, name) for name in names]
        for name, version in zip(names, newest, strict=True):
            if version is None:
                raise MissingTableError(f"{layer} table '{name}' not found under {self.root}")
        return [self.read(layer, name, before=f"{min(newest)}~") for name in names]

    def write(self, df: DataFrame, layer: str, name: str, version: str | None = None,
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new version, commit it, and return the rows written.

        Passing the same ``version`` again (a replayed step) rewrites that version
        folder and commits the same id, so the table ends up the same.
        """
        return self.write_measured(df, layer, name, {}, version, partition_by)["rows"]

    def write_measured(self, df: DataFrame, layer: str, name: str, measures: Mapping[str, Column],
                       version: str | None = None, partition_by: list[str] | None = None) -> dict:
        """Write as ``write`` does and return ``rows`` and the given aggregates, taken from the rows as they are written."""
        version = version or run_id()
        seen = Observation()
        named = [column.alias(measure) for measure, column in measures.items()]
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *named).write.mode("overwrite").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.version_dir(layer, name, version))
        found = dict(seen.get)
        self.spark.createDataFrame([(f"{version} {found['rows']}",)], "value string").coalesce(1).write.mode("append").text(
            self._commits(layer, name)
        )
        return found

    def count(self, layer: str, name: str) -> int:
        """Rows of the current version, as noted when it was written."""
        found = self._newest(layer, name)
        if found is None:
            raise MissingTableError(f"{layer} table '{name}' not found under {self.root}")
        return found[1]
