"""Shared steps of the linear text classifiers: holding out rows, bounded samples, feature vectors."""

from __future__ import annotations

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents, by a checksum of their id, that no model learns from."""
    fold = F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS
    return fold == HELD_OUT_FOLD


def bounded_sample(rows: DataFrame, key: str, per: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``per`` at most, chosen by a hash of ``key``.

    Values with fewer rows keep them all. The choice does not depend on the order or the
    partitions of the rows.
    """
    shares = rows.groupBy(per).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    drawn = F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20)
    return rows.join(F.broadcast(shares), per).where(drawn < F.col("_share")).drop("_share")


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """A feature vector for Spark's learners from sorted indices and their values."""

    @F.udf(VectorUDT())
    def vector(i, v):
        return SparseVector(size, i, v)

    return vector(indices, values)
