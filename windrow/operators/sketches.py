"""Sketches for approximate word statistics, with sizes independent of the input size."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
)

from windrow.functions.hashing import hash_bucket
from windrow.functions.times import Tumbling
from windrow.operators.windows import aggregate_by_window

# HyperLogLog with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_REGISTER_BITS = 14


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of counters.

    It never underestimates. The probability of overestimating by more than `e / width` of the
    total count is below `exp(-depth)`.
    """

    width: int = 65_536
    depth: int = 5

    def summarize(self, counts: DataFrame) -> DataFrame:
        """Build a sketch from a batch of `word` and `count` rows. Union sketches to merge them."""
        counters = self._counters(counts, "word")
        return counters.groupBy("layer", "slot").agg(F.sum("count").alias("count"))

    def estimate(self, sketch: DataFrame, terms: DataFrame) -> DataFrame:
        """Return each distinct `term` with its count `estimate` and the exact word `total`."""
        merged = sketch.groupBy("layer", "slot").agg(F.sum("count").alias("count"))
        total = sketch.filter(col("layer") == 0).agg(F.sum("count")).scalar()
        return (
            self._counters(terms.select("term").dropna().distinct(), "term")
            .join(merged, ["layer", "slot"], "left")
            .groupBy("term")
            .agg(F.min(coalesce("count", lit(0))).alias("estimate"))
            .select("term", coalesce(total, lit(0)).alias("total"), "estimate")
        )

    def _counters(self, df: DataFrame, column: str) -> DataFrame:
        layers = df.withColumn("layer", explode(lit(list(range(self.depth)))))
        return layers.withColumn("slot", hash_bucket(self.width, "layer", column))


@dataclass(frozen=True)
class FrequentWordsSketch:
    """A fixed-size heavy-hitters sketch for words that make up at least `share` of a window.

    Estimates are off by less than `error` of the total, and no word below `share - error` is
    reported. Each window has up to `parts` sketches, so no single task merges every partial sketch.
    """

    share: float
    error: float
    parts: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.error < self.share <= 1:
            raise ValueError("The error must be positive and smaller than the share")

    def summarize(self, words: DataFrame, window: Tumbling) -> DataFrame:
        """Build a partial `sketch` and its `total` word count for each window and part."""
        # Spark's frequent-items sketch has an error bound of 3.5 / counters, here below error / 2.
        sketch = expr(f"approx_top_k_accumulate(word, {round(8 / self.error)})").alias(
            "sketch"
        )
        sharded = words.withColumn("part", spark_partition_id() % self.parts)
        return aggregate_by_window(
            sharded, window, ["part"], count("*").alias("total"), sketch
        )

    def report(self, sketches: DataFrame) -> DataFrame:
        """Return each frequent `word` with its count `estimate` and the window's `total`.

        The input must be a batch of complete windows.
        """
        max_items = int(1 / (self.share - self.error / 2)) + 1
        top_words = expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_items})"
        )
        return (
            sketches.groupBy("window_start")
            .agg(F.sum("total").alias("total"), top_words.alias("leaders"))
            .select(
                "window_start", "total", inline("leaders").alias("word", "estimate")
            )
            .filter(col("estimate") >= col("total") * (self.share - self.error / 2))
        )


def build_vocabulary_sketches(words: DataFrame, window: Tumbling) -> DataFrame:
    """Return each window's exact count of `words` and a HyperLogLog `sketch` of distinct words."""
    sketch = hll_sketch_agg("word", _REGISTER_BITS).alias("sketch")
    return aggregate_by_window(words, window, [], count("*").alias("words"), sketch)
