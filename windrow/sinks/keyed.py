"""Keyed tables that support upserts using merge-on-read.

A merge aggregates its changes to one row per key, appends them as a new layer, and commits a
version: a manifest of the table's layers and committed loads. Readers merge the layers.
Newer layers are compacted into an older one once they are large enough relative to it, so a row is
rewritten only a logarithmic number of times and merge cost scales with batch size, not table size.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from windrow.loads import Load
from windrow.operators.conform import conform_to_schema
from windrow.parquet import write_parquet
from windrow.storage import Location, ScratchDirectory

# Aggregates each key to one row. The result must not depend on how rows are split across calls.
Combiner = Callable[[GroupedData], DataFrame]

# A layer is compacted once the total size of all newer layers reaches this multiple of its size.
COMPACTION_RATIO = 3

# Compacted layers are retained for this many merges, for readers still using an older version.
RETAINED_VERSIONS = 100

_MAX_VERSIONS = 10**12


@dataclass
class _Version:
    """Manifest for one table version. Layers are ordered oldest first."""

    number: int = 0
    layer_sizes: dict[str, int] = field(default_factory=dict)
    last_sequences: dict[str, int] = field(default_factory=dict)


class KeyedTable:
    """A directory-backed table that is unique on `keys`. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        schema: StructType,
        keys: Sequence[str],
        combiner: Combiner,
        compaction_ratio: float = COMPACTION_RATIO,
        retained_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.address = address
        self.schema = schema
        self.location = Location(spark, address).with_atomic_renames()
        self._keys = list(keys)
        self._combine = combiner
        self._compaction_ratio = compaction_ratio
        self._retained_versions = retained_versions
        self._known = _Version()
        self._last_use: dict[ScratchDirectory, int] = {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on key columns are pushed down to the scan."""
        return self._combined(list(self._current().layer_sizes))

    def merge(self, changes_df: DataFrame, load: Load) -> None:
        """Atomically upsert changes, combining rows with matching keys and inserting the rest.

        The load is skipped if it, or a later load from the same writer, is already committed.
        """
        current = self._current()
        if load.sequence <= current.last_sequences.get(load.writer, -1):
            return
        layer_sizes = current.layer_sizes | self._write(
            self._reduce(conform_to_schema(changes_df, self.schema))
        )
        if layers_to_compact := self._outweighed(layer_sizes):
            unchanged_layers = {
                name: size
                for name, size in layer_sizes.items()
                if name not in layers_to_compact
            }
            layer_sizes = unchanged_layers | self._write(
                self._combined(layers_to_compact)
            )
        sequences = current.last_sequences | {load.writer: load.sequence}
        self._publish(_Version(current.number + 1, layer_sizes, sequences))

    def unused_paths(self) -> list[str]:
        """List layers that no retained version references. Safe to delete while no merge runs."""
        latest = self._current().number
        retained = map(
            self._version, range(max(latest - self._retained_versions, 1), latest + 1)
        )
        referenced = {name for version in retained for name in version.layer_sizes}
        return [
            str(layer)
            for layer in self.location.glob("_data/*")
            if layer.name not in referenced
        ]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._combine(df.groupBy(*self._keys)).select(self.schema.names)

    def _outweighed(self, layer_sizes: dict[str, int]) -> list[str]:
        """Return the oldest layer that meets the compaction threshold and all newer layers."""
        names = list(layer_sizes)
        sizes = list(layer_sizes.values())
        for index, size in enumerate(sizes[:-1]):
            if sum(sizes[index + 1 :]) >= self._compaction_ratio * size:
                return names[index:]
        return []

    def _combined(self, layer_names: list[str]) -> DataFrame:
        if not layer_names:
            return conform_to_schema(
                self.spark.range(0).drop("id"), self.schema.toNullable()
            )
        paths = [str(self.location / f"_data/{name}/rows") for name in layer_names]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df if len(layer_names) == 1 else self._reduce(df)

    def _write(self, df: DataFrame) -> dict[str, int]:
        layer_dir = ScratchDirectory(self.location / "_data")
        self._last_use[layer_dir] = self._known.number
        write_parquet(df, str(layer_dir.location / "rows"))
        return {layer_dir.location.name: layer_dir.location.size()}

    def _version_file(self, version_number: int) -> Location:
        return self.location / f"_versions/{version_number:012d}.json"

    def _version(self, version_number: int) -> _Version:
        return _Version(**json.loads(self._version_file(version_number).read_text()))

    def _current(self) -> _Version:
        """Return the latest version. Numbers are contiguous, so binary search avoids a listing."""

        def is_latest(version_number: int) -> bool:
            return not self._version_file(version_number + 1).exists()

        if not is_latest(self._known.number):
            self._known = self._version(
                bisect_left(range(_MAX_VERSIONS), True, key=is_latest)
            )
        return self._known

    def _publish(self, version: _Version) -> None:
        """Commit a version and delete expired layers written by this instance."""
        self._version_file(version.number).write_text(json.dumps(asdict(version)))
        self._known = version
        for layer_dir, last_used_version in list(self._last_use.items()):
            if layer_dir.location.name in version.layer_sizes:
                self._last_use[layer_dir] = version.number
            elif version.number - last_used_version > self._retained_versions:
                layer_dir.remove()
                del self._last_use[layer_dir]


def keep_max_row(*columns: str) -> Combiner:
    """Build a combiner that keeps the max row per key, comparing all non-key `columns` in order."""

    def combine(grouped: GroupedData) -> DataFrame:
        return grouped.agg(F.max(struct(*columns)).alias("_winner")).select(
            "*", "_winner.*"
        )

    return combine
