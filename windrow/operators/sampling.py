"""Random splits and samples that are reproducible across runs."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from windrow.functions.hashing import uniform_draw
from windrow.operators.ordered import top_n_per_group


def assign_weighted(
    df: DataFrame, key: str, weights: Sequence[float], seed: int
) -> DataFrame:
    """Add a uniform `draw`, determined by the seed and key, and its 1-based `group_no`.

    Keys are assigned to groups in proportion to `weights`.
    """
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    if total <= 0 or min(exact_weights) < 0:
        raise ValueError("Weights must not be negative, and one must be positive")
    cutoffs = [
        float(cumulative / total) for cumulative in accumulate(exact_weights[:-1])
    ]
    group = sum(((col("draw") >= cutoff).cast("int") for cutoff in cutoffs), lit(1))
    return df.withColumn("draw", uniform_draw(seed, key)).withColumn("group_no", group)


def sample_per_group(
    df: DataFrame, key: str, member: str, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` distinct members per group of a batch, with the group's `population`."""
    members = df.select(key, member).distinct()
    sampled = top_n_per_group(
        members, key, size, uniform_draw(seed, key, member), member
    )
    populations = members.groupBy(key).agg(count("*").alias("population"))
    return sampled.drop("position").join(populations, key)
