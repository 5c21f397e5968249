"""Runtime options and Spark settings for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from windrow.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from windrow.storage import Location

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_DEFAULTS = {
    # RocksDB keeps state off-heap and spills to disk. Each batch uploads only its changelog.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions within each partition first to reduce shuffle volume for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Hadoop's local file system already writes checksums, and its default rename spawns a process.
_LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamOptions:
    """Options common to all streaming jobs.

    allowed_lateness: seconds that a window stays open past its end. Rows arriving after that go to
        the job's `late` table. If None, or during a drain, windows stay open until the end of input.
    strict: fail on the first invalid row instead of quarantining it.
    quarantine: table for invalid rows; defaults to the output address with a `_quarantine` suffix.
    checkpoint: directory for progress and state; defaults to a hidden directory inside the output.
    source_options: options for the Spark source, such as `maxBytesPerTrigger` to limit batch size.
    """

    allowed_lateness: int | None = 1800
    strict: bool = False
    quarantine: str | None = None
    checkpoint: str | None = None
    source_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def limits_batches(self) -> bool:
        """Whether a per-trigger limit may prevent a batch from reading all available input."""
        return any(name.lower().endswith("pertrigger") for name in self.source_options)


DEFAULT_OPTIONS = StreamOptions()
ZERO_LATENESS_OPTIONS = StreamOptions(allowed_lateness=0)


def build_query_settings(spark: SparkSession, checkpoint: Location) -> dict[str, str]:
    """Return Spark settings for starting a query, without overriding those set on the session."""
    defaults = _DEFAULTS | (_LOCAL_DEFAULTS if checkpoint.is_local else {})
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return unset_defaults | {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark))}
