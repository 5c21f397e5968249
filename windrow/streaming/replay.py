"""Replay recorded rows to a streaming job in batches that follow their original arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, unix_micros, unix_seconds

from windrow.functions.times import QUARTER_HOUR, Tumbling
from windrow.parquet import write_splittable_parquet
from windrow.session import new_work_dir
from windrow.storage import Location


class Replay:
    """An iterable that moves one staged batch per step into the input directory at `address`."""

    def __init__(self, rows: DataFrame, batch_id_col: Column):
        """Stage `rows` partitioned by the integer `batch_id_col`, in one pass without a shuffle."""
        work_dir = Location(
            rows.sparkSession, new_work_dir(rows.sparkSession, "replay")
        )
        self._waiting = work_dir / "waiting"
        self._landed = (work_dir / "landed").make_folder()
        self.address = str(self._landed)
        # When rows are recorded in arrival order, only a few tasks write files for each batch.
        write_splittable_parquet(
            rows.withColumn("batch", batch_id_col), str(self._waiting), "batch"
        )

    def __iter__(self) -> Iterator[int]:
        batch_dirs = self._waiting.glob("batch=*")
        for batch_id in sorted(
            int(batch_dir.name.removeprefix("batch=")) for batch_dir in batch_dirs
        ):
            self.land(batch_id)
            yield batch_id

    def land(self, batch_id: int) -> None:
        """Move a staged batch into the input directory so that all its rows appear at once."""
        batch_dir = self._waiting / f"batch={batch_id}"
        if batch_dir.exists():
            batch_dir.move_to(self._landed / batch_dir.name)


def replay_by_period(
    rows: DataFrame, arrival_col: str, period: Tumbling = QUARTER_HOUR
) -> Replay:
    """Create a replay with one batch for each non-empty `period` of `arrival_col`."""
    return Replay(rows, unix_seconds(period.start(arrival_col)))


def replay_in_parts(rows: DataFrame, arrival_col: str, num_batches: int = 3) -> Replay:
    """Create a replay with batches of roughly equal size, ordered by `arrival_col`."""
    arrival_micros = unix_micros(arrival_col)
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = rows.select(arrival_micros.alias("micros")).approxQuantile(
        "micros", probabilities, 0.01
    )
    return Replay(
        rows,
        sum(
            ((arrival_micros > boundary).cast("int") for boundary in boundaries), lit(0)
        ),
    )
