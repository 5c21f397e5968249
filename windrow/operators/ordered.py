"""Order-dependent batch operators that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    expr,
    lit,
    row_number,
    shiftright,
)

from windrow.functions.times import SECONDS_PER_DAY
from windrow.operators.reuse import checkpoint
from windrow.session import get_shuffle_partitions

# An aggregate that can merge its own partial results, such as F.sum, F.min or F.max.
AggregateFunction = Callable[[str], Column]

# Block sizes for arbitrary integer positions and for positions in epoch seconds.
INTEGER_BLOCK_SIZES = (2**12, 2**20)
DAY_BLOCK_SIZES = (SECONDS_PER_DAY,)


def top_n_per_group(
    df: DataFrame, key: str, limit: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based `position`.

    Spark applies the limit in every task before the shuffle, so large groups shuffle few rows.
    """
    position = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= limit)


def with_running_aggregates(
    df: DataFrame,
    agg_func: AggregateFunction,
    columns: Sequence[str],
    *,
    position: Column,
    blocks: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group of `keys`.

    For each column this adds `<column>_before`, its aggregate over the group's rows with a smaller
    `position` (null for the first row), and `<column>_overall`, its aggregate over the whole group.
    Positions must be integers that are unique within a group.

    Rows are sorted only within blocks of `blocks[0]` positions. The contribution of preceding
    blocks is computed recursively from the block totals, using blocks of `blocks[1]`, and so on.
    """
    checkpointed = checkpoint(df.withColumn("_position", position))
    return _accumulate_by_block(checkpointed, agg_func, columns, keys, blocks).drop(
        "_position"
    )


def lower_median(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the exact `median` of an integer column and the row `count` for each group.

    For an even count, the lower of the two middle values is used.
    """
    counts = df.groupBy(key, column).count()
    cumulative = with_running_aggregates(
        counts,
        F.sum,
        ["count"],
        position=col(column),
        blocks=INTEGER_BLOCK_SIZES,
        keys=[key],
    )
    num_below = coalesce("count_before", lit(0))
    median_rank = shiftright(col("count_overall") + 1, 1)
    return cumulative.filter(
        median_rank.between(num_below + 1, num_below + col("count"))
    ).select(key, col("count_overall").alias("count"), col(column).alias("median"))


def _accumulate_by_block(
    df: DataFrame,
    agg_func: AggregateFunction,
    columns: Sequence[str],
    keys: Sequence[str],
    blocks: Sequence[int],
) -> DataFrame:
    partition_keys = [*keys, "_block"] if blocks else keys
    window_spec = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_first("_position")
    )
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    running_aggs = {
        f"{name}_before": agg_func(name).over(preceding) for name in columns
    }
    if not blocks:
        # Base case: these rows are the top-level block totals, so each group is small.
        full_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            f"{name}_overall": agg_func(name).over(full_frame) for name in columns
        }
        return df.withColumns(running_aggs | totals)

    blocked = df.withColumn("_block", expr(f"_position div {blocks[0]}"))
    totals = blocked.groupBy(*keys, col("_block").alias("_position")).agg(
        *[agg_func(name).alias(name) for name in columns]
    )
    # Prepend a null-position row to each block, holding the aggregate of all preceding blocks.
    overall_columns = [f"{name}_overall" for name in columns]
    prefix_rows = _accumulate_by_block(
        totals, agg_func, columns, keys, blocks[1:]
    ).select(
        *keys,
        col("_position").alias("_block"),
        *[col(f"{name}_before").alias(name) for name in columns],
        *overall_columns,
    )
    return (
        blocked.unionByName(prefix_rows, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(df.sparkSession), *partition_keys)
        .withColumns(
            running_aggs
            | {name: F.max(name).over(preceding) for name in overall_columns}
        )
        .filter(col("_position").isNotNull())
        .drop("_block")
    )
