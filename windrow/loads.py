"""Idempotent loads: each batch of rows has an id, so a sink can detect a retried write."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from windrow.parquet import write_parquet
from windrow.storage import Location, ScratchDirectory

LOAD_ID = "load_id"

# Spark's readers skip directories whose name starts with an underscore.
STAGING_DIR = "_staging"


@dataclass(frozen=True)
class Load:
    """A write identified by `writer` and `sequence`, such as a streaming query's micro-batch."""

    writer: str
    sequence: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.writer):
            raise ValueError(
                f"A load needs a name that is safe in a path, not {self.writer!r}"
            )

    @property
    def id(self) -> str:
        return f"{self.writer}-{self.sequence:010d}"


def commit_load(df: DataFrame, output_dir: Location, load: Load) -> bool:
    """Write `df` to a Parquet directory as the partition `load_id=...`, unless it already exists.

    The commit is atomic for readers. Returns whether the partition exists afterwards; an empty load
    does not create one. The DataFrame is evaluated even for a retried load, because a streaming
    query only saves its state while its batch is being consumed.
    """
    partition = f"{LOAD_ID}={load.id}"
    target = output_dir / partition
    with ScratchDirectory(output_dir / STAGING_DIR) as scratch:
        write_parquet(
            df.withColumn(LOAD_ID, lit(load.id)), str(scratch / "rows"), LOAD_ID
        )
        staged = scratch / "rows" / partition
        if staged.exists() and not target.exists():
            staged.move_to(target)
    return target.exists()
