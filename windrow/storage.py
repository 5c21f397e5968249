"""Path utilities for any file system that Spark can access.

Spark tasks read and write all row data. This module only lists and renames their output and
manages small marker files. Like Spark's streaming checkpoints, it requires atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from copy import copy
from typing import Any, Self

from pyspark.sql import SparkSession

# Object store schemes, where a rename copies objects one by one and can fail partway through.
OBJECT_STORES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cos",
    "cosn",
    "obs",
    "swift",
)

# Renames are I/O-bound round trips to the file system, so many can run concurrently.
_MAX_PARALLEL_MOVES = 16


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self._uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self._uri

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._at(self._uri.rpartition("/")[0])

    @property
    def is_local(self) -> bool:
        return self._uri.startswith("file:")

    def with_atomic_renames(self) -> Self:
        """Return this location, or raise if it is in an object store without atomic renames."""
        if self._uri.partition(":")[0] in OBJECT_STORES:
            raise ValueError(
                f"{self} lies in an object store, but tables, topics, checkpoints and archive "
                "folders need atomic renames; records_to_objects can archive there"
            )
        return self

    def exists(self) -> bool:
        return self._files.exists(self._path())

    def is_file(self) -> bool:
        return self._files.isFile(self._path())

    def make_folder(self) -> Self:
        self._files.mkdirs(self._path())
        return self

    def glob(self, pattern: str) -> list[Location]:
        """List the locations under this directory that match `pattern`, sorted by path."""
        statuses = self._files.globStatus((self / pattern)._path()) or []
        return [self._at(status.getPath().toString()) for status in statuses]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path()).getLength()

    def move_to(self, target: Location) -> None:
        """Atomically rename this file or directory. Never overwrites an existing target."""
        target_path = target._path()
        if self._files.exists(target_path):
            raise FileExistsError(f"{target} exists already")
        if not self._files.rename(self._path(), target_path):
            raise OSError(f"Could not rename {self} to {target}")

    def can_concatenate(self) -> bool:
        """Return whether the file system has native concat, like HDFS's zero-copy operation."""
        return self._files.hasPathCapability(self._path(), "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[Location]) -> None:
        """Create this file by concatenating `parts`, which must be in the same directory."""
        sources = self._gateway.new_array(self._new_path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = part._path()
        self._files.create(self._path(), False).close()
        self._files.concat(self._path(), sources)

    def read_text(self) -> str:
        with closing(self._files.open(self._path())) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.draft"
        with closing(self._files.create(temp_file._path(), False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def _path(self) -> Any:
        return self._new_path(self._uri)

    def _java_class(self, name: str) -> Any:
        return getattr(self._gateway.jvm, name)

    def _at(self, uri: str) -> Location:
        location = copy(self)
        location._uri = uri
        return location


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Run the (source, target) renames in parallel. Targets must not already exist."""
    with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
        for future in [pool.submit(source.move_to, target) for source, target in moves]:
            future.result()


class ScratchDirectory:
    """A newly created, uniquely named directory. These are the only paths the library deletes.

    As a context manager, it returns the directory's location and deletes the directory on exit.
    """

    def __init__(self, parent: Location):
        self.location = (parent / uuid.uuid4().hex).make_folder()

    def rename(self, name: str) -> None:
        """Rename the completed directory to its final name, which must not already exist."""
        target = self.location.parent / name
        self.location.move_to(target)
        self.location = target

    def remove(self) -> None:
        self.location._files.delete(self.location._path(), True)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *error: object) -> None:
        self.remove()
