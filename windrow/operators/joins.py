"""Joins that keep tasks balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from windrow.session import get_shuffle_partitions

# A salted key holds at most 1 / _SPLITS_PER_TASK of the average number of rows per task.
_SPLITS_PER_TASK = 4

# A stream's key frequencies are not known in advance, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16


class KeySalter:
    """Salts the hot keys of `rows` to spread them across the tasks of a join on key and `salt`.

    Each key gets salt buckets in proportion to its row count. Only a few keys per task can be hot,
    which bounds both the keys inlined in the query plan and the rows that are replicated.
    """

    def __init__(self, rows: DataFrame, key: str, tasks: int | None = None):
        num_splits = _SPLITS_PER_TASK * (
            tasks or get_shuffle_partitions(rows.sparkSession)
        )
        self._salts = (
            lit(_STREAM_SALT_BUCKETS)
            if rows.isStreaming
            else _salt_count_by_frequency(rows, key, num_splits)
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt the large side of the join by assigning each row one of its key's salts."""
        return rows.withColumn(
            "salt", pmod(xxhash64(*rows.columns), self._salts).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each row on the lookup side of the join once per salt of its key."""
        return rows.withColumn("salt", explode(sequence(lit(0), self._salts - 1)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows`, which may be skewed, to a `lookup` table with few rows per key.

    The lookup table is broadcast if it fits the session's threshold. Otherwise the join is salted,
    which takes an extra pass over the keys of `rows`. Both sides should therefore be materialized,
    so that the size is known and the extra pass is cheap.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup is an inner or a left join, not {how!r}")
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    salter = KeySalter(rows, key)
    return (
        salter.scatter(rows)
        .join(salter.replicate(lookup), [key, "salt"], how)
        .drop("salt")
    )


def anti_join(rows: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in `existing`. Keys must be unique on each side.

    If the keys of `rows` can be broadcast, the existing keys are scanned without a shuffle.
    """
    existing_keys = existing.select(key)
    if can_broadcast(rows.select(key)) and not can_broadcast(existing_keys):
        existing_keys = existing_keys.join(
            broadcast(rows.select(key)), key, "left_semi"
        )
    return rows.join(existing_keys, key, "left_anti")


def can_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within `spark.sql.autoBroadcastJoinThreshold`."""
    execution = df._jdf.queryExecution()
    threshold = (
        execution.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()
    )
    return int(str(execution.optimizedPlan().stats().sizeInBytes())) <= threshold


def _salt_count_by_frequency(rows: DataFrame, key: str, num_splits: int) -> Column:
    """Return the number of salt buckets for each row's key.

    This is the smallest power of two that limits each bucket to 1 / `num_splits` of all rows.
    """
    counts = rows.groupBy(xxhash64(key).alias("hash")).count()
    bucket_size = greatest(counts.agg(F.sum("count")).scalar() / num_splits, lit(1))
    salt_bits = ceil(log2(col("count") / bucket_size)).alias("doublings")
    hot_keys = counts.select("hash", salt_bits).filter(col("doublings") > 0)
    tiers = hot_keys.groupBy("doublings").agg(collect_list("hash")).collect()
    salt_counts = [
        when(xxhash64(key).isin(hashes), 2**bits) for bits, hashes in sorted(tiers)
    ]
    return coalesce(*salt_counts, lit(1))
