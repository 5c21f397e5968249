"""Multiset operations on batch DataFrames that may contain duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

from windrow.session import get_shuffle_partitions

# Maximum number of copies of a row that a task generates at once.
COPIES_PER_BUNDLE = 100_000


def except_all(
    left: DataFrame, right: DataFrame, bundle_size: int = COPIES_PER_BUNDLE
) -> DataFrame:
    """Return the multiset difference of `left` and `right`, preserving duplicates.

    Equivalent to `exceptAll`, but avoids building all copies of a row in one task's memory.
    """
    columns = left.columns
    signed = left.withColumn("_copies", lit(1)).unionByName(
        right.withColumn("_copies", lit(-1))
    )
    copies = col("_copies")
    return (
        signed.groupBy(columns)
        .agg(F.sum(copies).alias("_copies"))
        .filter(copies > 0)
        .withColumn("_made", explode(sequence(lit(0), copies - 1, lit(bundle_size))))
        .repartition(get_shuffle_partitions(left.sparkSession), *columns, "_made")
        .withColumn("_left", least(copies - col("_made"), lit(bundle_size)))
        .withColumn("_copy", explode(sequence(lit(1), "_left")))
        .select(columns)
    )
