"""Session settings and the shared folder jobs write to.

Jobs that persist tables write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach; a machine-local
temporary folder would not survive the loss of the machine that holds it.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
# Independent steps whose Spark jobs run side by side; more would mostly wait for each other.
STEPS_AT_ONCE = 4

# Settings a job session should carry: adaptive execution re-plans joins and
# partition counts from measured sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


class NoSharedFolderError(RuntimeError):
    """The session names no shared folder for job output."""


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder: ``spark.checkpoint.dir`` or the one set on the context.

    When neither is set and the session runs in local mode (driver and executors
    on one machine), a new local folder is made and set as the checkpoint folder;
    on a cluster an unset folder is an error, since a machine-local path would not
    be reachable from other executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="strata-shared-")
        spark.sparkContext.setCheckpointDir(local)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise NoSharedFolderError(
        "set spark.checkpoint.dir to a folder every executor can reach before running jobs that write tables"
    )


def run_id() -> str:
    """Sortable unique id for one job run."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/strata/{job}/{run_id()}"


def at_once(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run steps that don't need each other side by side and return their results in order.

    While one step plans, commits or waits for its last tasks, the others use the free cores. Earlier
    steps start first. All steps end before the first failure is raised.
    """
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]
