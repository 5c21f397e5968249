"""SparkSession creation, scoped configuration overrides and the shared working directory."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. The library also works in any other session."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of each column operation costs more than the operation.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(settings or {})
    )
    return builder.getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize, as in stateful streaming.

    Uses the session setting, except where one task per core is enough: local mode caps it at the
    core count, and a fixed-size cluster with no explicit setting uses the core count.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    num_cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return min(num_partitions, num_cores)
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        num_partitions
        if dynamic_allocation or spark.conf.get(SHUFFLE_PARTITIONS, None)
        else num_cores
    )


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/windrow/{prefix}-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, where files outlive the executor that wrote them.

    Only a session that runs on a single machine may go without one, and then gets a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="windrow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def _is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
