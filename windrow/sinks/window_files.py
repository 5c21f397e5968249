"""Archives with one JSON Lines file per window, or per window and shard."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate, groupby
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    substring,
    substring_index,
    to_timestamp_ltz,
    unix_seconds,
)

from windrow.functions.times import Tumbling
from windrow.loads import STAGING_DIR, Load
from windrow.operators.windows import with_shard
from windrow.session import scoped_settings, get_shuffle_partitions
from windrow.sources.text import read_lines
from windrow.storage import Location, ScratchDirectory, move_all

# File names look like 2024-02-28/20240228T235930Z-20240229T000000Z-3.jsonl: the UTC date, the
# window start and end, and an optional shard number.
_FILE_NAME_TIME_FORMAT = "%Y%m%dT%H%M%SZ"

# Matches Spark's part files before they are renamed to their final names.
_PART_FILE_GLOB = "file=*/part-*"

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Row or byte counts keyed by window start in epoch seconds. Used only to balance write tasks;
# without them, a write takes an extra pass to count its rows.
WindowSizes = Mapping[int, int]


class WindowArchive:
    """Reads the window files under an address, regardless of which sink wrote them."""

    def __init__(self, spark: SparkSession, address: str):
        self.spark = spark
        self.address = address
        self._root = Location(spark, address)

    def read(self, since: date | None = None) -> DataFrame:
        """Read each line as `record` with its `file` name, optionally from `since` onward."""
        day_dirs = [
            day_dir
            for day_dir in self._root.glob("[0-9]*")
            if day_dir.name >= str(since or "")
        ]
        return self._lines(day_dirs)

    def _lines(self, paths: list[Location]) -> DataFrame:
        lines_df = read_lines(self.spark, list(map(str, paths)))
        return lines_df.select("value", "_metadata.file_name").toDF("record", "file")


class WindowFileSink(WindowArchive):
    """Writes window files to a directory. Each appears atomically, and only `add` replaces it."""

    def __init__(self, spark: SparkSession, address: str):
        super().__init__(spark, address)
        self.location = self._root.with_atomic_renames()

    def write(
        self,
        df: DataFrame,
        load: Load,
        window: Tumbling,
        num_shards: int | None = None,
        sizes: WindowSizes | None = None,
    ) -> None:
        """Write complete windows from stored or cached rows of `window_start` and `record`.

        Retrying a load publishes its remaining files. Files from other loads are never overwritten.
        """
        pending_dir = self.location / STAGING_DIR / load.id
        with ScratchDirectory(self.location / STAGING_DIR) as scratch_dir:
            staging_dir = scratch_dir / "files"
            _write_files(_assign_files(df, num_shards), staging_dir, num_shards, sizes)
            if not pending_dir.exists() and staging_dir.size():
                staging_dir.move_to(pending_dir)
        # The pending directory is left behind as a marker that the load has been written.
        self._publish(_list_staged_files(pending_dir, window))

    def add(
        self,
        df: DataFrame,
        load_ids: Sequence[str],
        window: Tumbling,
        num_shards: int | None,
    ) -> None:
        """Add records from the given loads, rewriting only the affected window files.

        Call `finish_additions` first. Replaced files are backed up under `_replaced`.
        """
        new_df = _assign_files(df, num_shards)
        added_bytes = F.sum(octet_length("record") + 1).alias("gain")
        existing_df, sizes = self._present(
            new_df.groupBy("second", "shard", "file").agg(added_bytes), window
        )
        with ScratchDirectory(self.location / STAGING_DIR) as scratch_dir:
            staging_dir = scratch_dir / "files"
            _write_files(
                new_df.unionByName(existing_df), staging_dir, num_shards, sizes
            )
            (staging_dir / "loads").write_text("\n".join(load_ids))
            staging_dir.move_to(
                (self.location / "_additions").make_folder() / scratch_dir.name
            )
        self.finish_additions(window)

    def finish_additions(self, window: Tumbling) -> set[str]:
        """Complete any interrupted `add` and return the IDs of all loads added so far."""
        load_ids = set()
        for addition_dir in self.location.glob("_additions/*"):
            staged_files, backup_dir = (
                _list_staged_files(addition_dir, window),
                self.location / "_replaced",
            )
            if existing_files := [
                self.location / name
                for name in staged_files
                if (self.location / name).exists()
            ]:
                backup_dir = (backup_dir / addition_dir.name).make_folder()
                move_all((file, backup_dir / file.name) for file in existing_files)
            self._publish(staged_files)
            load_ids.update((addition_dir / "loads").read_text().split())
        return load_ids

    def _present(
        self, files_df: DataFrame, window: Tumbling
    ) -> tuple[DataFrame, WindowSizes]:
        """Return the given files' existing records and their bytes per window, including `gain`.

        Lines are joined on file name, which is far cheaper than parsing the name for every line.
        """
        files_table = files_df.toArrow()
        paths = [
            self.location / _file_name(file_key, window)
            for file_key in files_table["file"].to_pylist()
        ]
        file_sizes = {path: path.size() for path in paths if path.exists()}
        window_sizes = Counter()
        for row, path in zip(files_table.to_pylist(), paths):
            window_sizes[row["second"]] += file_sizes.get(path, 0) + (row["gain"] or 0)
        files_table = files_table.append_column(
            "name", pa.array([path.name for path in paths], pa.string())
        )
        lookup_df = broadcast(
            self.spark.createDataFrame(files_table.drop_columns("gain"))
        )
        lines_df = self._lines(list(file_sizes)).withColumnRenamed("file", "name")
        return lines_df.join(lookup_df, "name").drop("name"), window_sizes

    def _publish(self, staged_files: dict[str, Location]) -> None:
        for day in {name.partition("/")[0] for name in staged_files}:
            (self.location / day).make_folder()
        move_all((file, self.location / name) for name, file in staged_files.items())


class WindowObjectSink(WindowArchive):
    """Writes window files under a prefix in an object store that cannot rename or append.

    Each task uploads directly to the final object names using Arrow's file system client. A
    window's content is final before it is written, so a retry uploads identical objects.
    """

    location = None

    def write(
        self,
        df: DataFrame,
        load: Load,
        window: Tumbling,
        num_shards: int | None = None,
        sizes: WindowSizes | None = None,
    ) -> None:
        """Write complete windows from stored or cached rows of `window_start` and `record`."""
        scheme, _, path = str(self._root).partition(":")
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"

        def upload_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(root_uri)
            for file_key, chunks in groupby(
                _concat_lines_by_file(batches), lambda chunk: chunk[0]
            ):
                name = _file_name(file_key, window)
                if isinstance(filesystem, fs.LocalFileSystem):
                    filesystem.create_dir(f"{root}/{name.partition('/')[0]}")
                with filesystem.open_output_stream(f"{root}/{name}") as stream:
                    size = sum(stream.write(data) for _, data in chunks)
                yield pa.record_batch({"name": [name], "size": [size]})

        partitioned_df = _repartition_by_file(
            _assign_files(df, num_shards), num_shards, sizes
        )
        sorted_df = partitioned_df.sortWithinPartitions("file", "record")
        for name, size in sorted_df.mapInArrow(
            upload_partition, "name string, size long"
        ).collect():
            # An aborted task attempt can still close its upload and overwrite the successful one.
            if (self._root / name).size() != size:
                raise OSError(f"{self._root / name} is incomplete; run the job again")


def extract_shard(file_name: Column | str) -> Column:
    """Extract the shard number from a file name, or null if the file is unsharded."""
    return regexp_extract(file_name, r"Z-(\d+)\.jsonl$", 1).try_cast("int")


def extract_window_start(file_name: Column | str) -> Column:
    """Parse the window start timestamp from a file name."""
    return to_timestamp_ltz(
        substring_index(file_name, "-", 1), lit("yyyyMMdd'T'HHmmssX")
    )


def extract_hour_prefix(file_name: Column | str) -> Column:
    """Extract a file name's UTC hour prefix, e.g. `20240228T23`, without parsing it."""
    return substring(file_name, 1, len("yyyyMMddTHH"))


def _assign_files(df: DataFrame, num_shards: int | None) -> DataFrame:
    df = df.select("window_start", "record")
    if num_shards is None:
        return _with_file_name(df.withColumn("shard", lit(None).cast("int")))
    return _with_file_name(with_shard(df, num_shards))


def _with_file_name(df: DataFrame) -> DataFrame:
    start_seconds = unix_seconds("window_start")
    file_key = concat_ws("_", start_seconds, "shard")
    return df.select(
        start_seconds.alias("second"), "shard", file_key.alias("file"), "record"
    )


def _repartition_by_file(
    df: DataFrame, num_shards: int | None, sizes: WindowSizes | None = None
) -> DataFrame:
    """Repartition as evenly as possible while keeping each `file` in a single partition.

    Files are split into equal ranges by cumulative size, which avoids the skew of two
    partition-sized files hashing to the same task. The broadcast has one row per window in the
    batch. Only windows missing from `sizes` fall back to hash partitioning.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(df.sparkSession)
    df = df.dropna(subset="second")
    if sizes is None:
        counts = df.groupBy("second").count().toArrow()
    else:
        columns = [
            pa.array(values, pa.int64()) for values in (sizes.keys(), sizes.values())
        ]
        counts = pa.table(columns, ["second", "count"])
    counts = counts.sort_by([("count", "descending")])
    *offsets, total = accumulate(counts["count"].to_pylist(), initial=0)
    offsets_df = spark.createDataFrame(
        counts.append_column("before", pa.array(offsets, pa.int64()))
    )
    shard_midpoint = (coalesce("shard", lit(0)) + 0.5) / (num_shards or 1)
    partition_id = (
        (col("before") + shard_midpoint * col("count")) * num_partitions / max(total, 1)
    )
    partition_id = coalesce(
        partition_id.cast("int"), pmod(F.hash("file"), num_partitions)
    )
    assigned_df = df.join(broadcast(offsets_df), "second", "left").withColumn(
        "task", partition_id
    )
    return (
        assigned_df.select("task", "file", "record")
        .repartitionById(num_partitions, "task")
        .drop("task")
    )


def _write_files(
    df: DataFrame,
    output_dir: Location,
    num_shards: int | None,
    sizes: WindowSizes | None = None,
) -> None:
    """Write one text file for each value of `file`.

    If the file system supports concatenation, a large file is written as parts by multiple tasks.
    Otherwise a single task has to write the whole file.
    """
    spark = df.sparkSession
    if not output_dir.can_concatenate():
        _repartition_by_file(df, num_shards, sizes).write.partitionBy("file").text(
            str(output_dir)
        )
        return
    parts = df.select("file", "record").hint(
        "rebalance", get_shuffle_partitions(spark), "file"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts.write.partitionBy("file").text(str(output_dir))
    for _, group in groupby(
        output_dir.glob(_PART_FILE_GLOB), lambda part: part.parent.name
    ):
        if len(parts := list(group)) > 1:
            _concat_part_files(parts)


def _concat_part_files(part_files: list[Location]) -> None:
    """Replace a directory's part files with one merged file, even if concat keeps its sources."""
    partition_dir = part_files[0].parent
    temp_dir = partition_dir.parent.parent / partition_dir.name
    partition_dir.move_to(temp_dir)
    (temp_dir / "whole").concatenate([temp_dir / part.name for part in part_files])
    (temp_dir / "whole").move_to(partition_dir.make_folder() / "part-whole")


def _list_staged_files(staging_dir: Location, window: Tumbling) -> dict[str, Location]:
    """Return the unpublished files in `staging_dir`, keyed by their final names."""
    part_files = staging_dir.glob(_PART_FILE_GLOB)
    return {
        _file_name(file.parent.name.removeprefix("file="), window): file
        for file in part_files
    }


def _concat_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the file key and concatenated lines for each run of one file in a sorted batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        records = batch["record"].to_numpy(False)
        run_ends = runs.run_ends.to_pylist()
        for file_key, start, end in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield file_key, "\n".join([*records[start:end], ""]).encode()


def _file_name(file_key: str, window: Tumbling) -> str:
    start_seconds, *shard = file_key.split("_")
    start = datetime.fromtimestamp(int(start_seconds), UTC)
    end = start + timedelta(seconds=window.seconds)
    name = "-".join(
        [
            start.strftime(_FILE_NAME_TIME_FORMAT),
            end.strftime(_FILE_NAME_TIME_FORMAT),
            *shard,
        ]
    )
    return f"{start.date()}/{name}.jsonl"
