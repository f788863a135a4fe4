"""Bounded memory for Python tasks."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Hand Python tasks at most some 8 MB of rows at once, however long the texts are.

    This is a setting of the session, because Spark reads it when a plan runs. A lower limit
    that the session already has is kept.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(SETTING, str(BATCH_BYTES))
