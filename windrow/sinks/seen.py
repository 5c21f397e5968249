"""Track the messages a table has ingested, for deduplication across loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_seconds

from windrow.functions.times import HOUR
from windrow.loads import STAGING_DIR, Load
from windrow.operators.joins import anti_join
from windrow.parquet import write_parquet
from windrow.storage import Location, ScratchDirectory, move_all


class SeenMessageStore:
    """Stores each message's `fingerprint`, partitioned by `publish_time` hour and by load.

    A batch lists and reads only the hourly partitions it touches, however old or far apart.
    """

    def __init__(self, directory: Location):
        self._folder = directory

    def unseen(self, batch_df: DataFrame, load: Load) -> DataFrame:
        """Deduplicate a stored or cached batch and drop messages ingested by other loads."""
        hours = [
            row.hour for row in batch_df.select(_hour_partition()).distinct().collect()
        ]
        load_dirs = [
            load_dir
            for hour in hours
            for load_dir in self._folder.glob(f"hour={hour}/*")
        ]
        if paths := [
            str(load_dir) for load_dir in load_dirs if load_dir.name != load.id
        ]:
            seen_df = batch_df.sparkSession.read.schema("fingerprint binary").parquet(
                *paths
            )
            return anti_join(batch_df.distinct(), seen_df, "fingerprint")
        return batch_df.distinct()

    def remember(self, messages_df: DataFrame, load: Load) -> None:
        """Store the messages' fingerprints. Retrying a load adds only its missing partitions."""
        with ScratchDirectory(self._folder / STAGING_DIR) as scratch_dir:
            write_parquet(
                messages_df.select("fingerprint", _hour_partition()),
                str(scratch_dir / "rows"),
                "hour",
            )
            hour_dirs = scratch_dir.glob("rows/hour=*")
            targets = [
                (self._folder / hour_dir.name).make_folder() / load.id
                for hour_dir in hour_dirs
            ]
            move_all(move for move in zip(hour_dirs, targets) if not move[1].exists())


def _hour_partition() -> Column:
    return unix_seconds(HOUR.start("publish_time")).alias("hour")
