"""Control when and how often expensive expressions and DataFrames are evaluated."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, call_function, explode, inline, lit, struct

from windrow.parquet import write_parquet
from windrow.session import get_shared_dir, new_work_dir

# Bounds the task and driver memory used by each `value_counts` aggregate.
_MAX_DISTINCT_VALUES = 100_000


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate `value` only once per row.

    Catalyst inlines a column's expression into every filter on that column, which would parse a
    payload several times. The trailing generator blocks this predicate pushdown.
    """
    return rows.withColumn(name, value).withColumn(name, explode(array(name)))


def add_optimization_barrier(rows: DataFrame, *passthrough: str) -> DataFrame:
    """Block predicate pushdown and column pruning so upstream steps process every row and column.

    Filters that reference only the `passthrough` columns can still be pushed down.
    """
    barrier_columns = [name for name in rows.columns if name not in passthrough]
    return rows.select(*passthrough, inline(array(struct(*barrier_columns))))


def value_counts(value: Column) -> Column:
    """Aggregate into (value, row count) pairs for `observe`, which does not support grouping.

    Nulls are excluded. Counts are exact for up to 100,000 distinct values. Beyond that, only
    frequent values are listed, with approximate counts, so callers must not rely on completeness.
    """
    max_items = lit(_MAX_DISTINCT_VALUES)
    counts = call_function("approx_top_k", value, max_items, max_items)
    return F.filter(counts, lambda entry: entry["item"].isNotNull())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a batch to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a batch as Parquet to `path`, by default in the shared directory, and read it back.

    Unlike a checkpoint, this gives Spark accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    path = path or new_work_dir(spark, "rows")
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame, measure: bool = False) -> Iterator[DataFrame]:
    """Cache a batch for the duration of a `with` block. Lost partitions are recomputed.

    If `measure` is set, the cache is populated eagerly so that joins are planned using its actual
    size.
    """
    rows.persist()
    try:
        if measure:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
