"""Test joins, running aggregates, graphs and sampling against brute-force references."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, pmod, spark_partition_id, when

from tests.helpers import assert_close, get_executed_plan, rows
from windrow.operators.graphs import find_roots, page_rank
from windrow.operators.joins import KeySalter, anti_join, lookup_join
from windrow.operators.multisets import except_all
from windrow.operators.ordered import (
    with_running_aggregates,
    lower_median,
    top_n_per_group,
)
from windrow.operators.reuse import materialize
from windrow.operators.sampling import assign_weighted, sample_per_group
from windrow.operators.windows import with_shard
from windrow.session import scoped_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where every third row has key 0 and a few keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 500)
    return materialize(spark.range(9000).withColumn("key", key))


@pytest.fixture(scope="module")
def squares(spark):
    return materialize(spark.range(400).selectExpr("id AS key", "id * id AS square"))


def test_lookup_join_broadcasts_small_table(skewed, squares):
    assert "BroadcastHashJoin" in get_executed_plan(lookup_join(skewed, squares, "key"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(skewed, squares, no_broadcast, how):
    joined_df = lookup_join(skewed, squares, "key", how)
    assert rows(joined_df) == rows(skewed.join(squares, "key", how))
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_anti_join_uses_semi_join_for_small_left_side(spark, skewed):
    small_df = spark.range(8998, 9002)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        unmatched_df = anti_join(small_df, skewed, "id")
        assert rows(unmatched_df) == [
            (9000,),
            (9001,),
        ] and "LeftSemi" in get_executed_plan(unmatched_df)


def test_except_all_spreads_duplicate_rows_across_partitions(spark):
    left_df = spark.createDataFrame(
        zip(["hot"] * 1003 + [None] * 2 + ["few"]), "word string"
    )
    right_df = spark.createDataFrame(
        zip(["hot", None, "few", "few", "other"]), "word string"
    )
    missing_df = except_all(left_df, right_df, bundle_size=10)
    assert rows(missing_df) == [(None,)] + [("hot",)] * 1002
    assert (
        max(size for _, size in rows(missing_df.groupBy(spark_partition_id()).count()))
        < 300
    )


def test_salting_distributes_hot_key_evenly(skewed):
    salted_df = KeySalter(skewed, "key").scatter(skewed).repartition(8, "key", "salt")
    sizes = [size for _, size in rows(salted_df.groupBy(spark_partition_id()).count())]
    assert max(sizes) < 0.2 * sum(sizes)


def test_salting_splits_many_hot_keys_by_frequency(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 151).alias("key")
    skewed_df = spark.range(600_000).select("id", key)
    salter = KeySalter(skewed_df, "key", tasks=1000)
    partition_id = pmod(F.hash("key", "salt"), 1000)
    sizes = [
        size
        for _, size in rows(salter.scatter(skewed_df).groupBy(partition_id).count())
    ]
    assert len(sizes) > 990 and max(sizes) < 3 * 600
    assert salter.replicate(skewed_df.select("key").distinct()).count() < 8 * 1000 + 152


@pytest.mark.parametrize(
    ("fold", "in_python", "blocks"),
    [(F.sum, sum, [4, 4]), (F.max, max, [7]), (F.min, min, [])],
)
def test_running_aggregates_span_block_boundaries(spark, fold, in_python, blocks):
    rng = random.Random(3)
    positions = [*rng.sample(range(-60, 60), 50), -(2**63), 2**63 - 1]
    input_rows = [
        (key, position, rng.choice([None, *range(-5, 9)]))
        for key in (None, "a", "b")
        for position in sorted(rng.sample(positions, 40))
    ]

    def aggregate_before(key, limit):
        values = [
            v
            for k, position, v in input_rows
            if k == key and position < limit and v is not None
        ]
        return in_python(values) if values else None

    df = spark.createDataFrame(input_rows, "key string, at long, value long")
    result = with_running_aggregates(
        df, fold, ["value"], position=col("at"), blocks=blocks, keys=["key"]
    )
    assert rows(result, "key", "at", "value", "value_before", "value_overall") == [
        (
            key,
            position,
            value,
            aggregate_before(key, position),
            aggregate_before(key, math.inf),
        )
        for key, position, value in input_rows
    ]


def test_lower_median_is_exact(spark):
    rng = random.Random(5)
    groups = {
        0: [7],
        1: [1, 2],
        2: [5] * 50 + [-(10**17), 10**17],
        3: [rng.randrange(-(10**5), 10**5) for _ in range(2001)],
        4: [rng.randrange(-(10**15), 10**15) for _ in range(200)],
    }
    input_rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = lower_median(
        spark.createDataFrame(input_rows, "key int, value long"), "key", "value"
    )
    assert rows(medians_df) == [
        (key, len(values), statistics.median_low(values))
        for key, values in groups.items()
    ]


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, "key", 2, desc("id"))
    assert rows(top_df.filter("key = 0"), "position", "id") == [(1, 8997), (2, 8994)]
    assert "2, Partial" in get_executed_plan(top_df)


def test_page_rank_handles_dangling_nodes_self_loops_and_hubs(spark, no_broadcast):
    weights = {("hub", f"leaf{n}"): n + 1 for n in range(20)} | {
        ("a", "a"): 2,
        ("a", "hub"): 1,
    }
    nodes = {"alone", *(node for edge in weights for node in edge)}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    input_rows = [(*edge, weight) for edge, weight in weights.items()] + [
        (node, None, 1) for node in nodes
    ]
    edges_df = spark.createDataFrame(
        input_rows, "source string, target string, weight long"
    )
    assert_close(
        rows(page_rank(edges_df, iterations=3, damping=0.85)), sorted(scores.items())
    )


def test_find_roots_handles_long_chains_missing_parents_and_cycles(spark, no_broadcast):
    parents = {
        0: None,
        500: 999,
        501: 500,
        600: 600,
        700: 701,
        701: 702,
        702: 700,
        703: 702,
    }
    parents |= {node: node - 1 for node in range(1, 70)} | dict.fromkeys(
        range(100, 200), 33
    )

    def find_root_and_depth(node):
        visited = []
        while parents.get(node) is not None:
            if node in visited:
                return None, None
            visited.append(node)
            node = parents[node]
        return node, len(visited)

    roots_df = find_roots(
        spark.createDataFrame(parents.items(), "node long, parent long")
    )
    assert rows(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]


def test_assign_weighted_is_proportional_and_deterministic(spark):
    weights, num_rows = [0.1, 0.2, 0.3, 0.4], 20_000
    assignments = rows(assign_weighted(spark.range(num_rows), "id", weights, seed=42))
    for half in (assignments[: num_rows // 2], assignments[num_rows // 2 :]):
        counts = Counter(group for *_, group in half)
        for group, weight in enumerate(weights, start=1):
            expected = len(half) * weight
            assert abs(counts[group] - expected) <= 1 + 5 * math.sqrt(
                expected * (1 - weight)
            )
    for _, draw, group in assignments:
        assert 0 <= draw < 1 and group == 1 + (draw >= 0.1) + (draw >= 0.3) + (
            draw >= 0.6
        )
    subset_df = spark.range(9, -1, -1).repartition(3)
    assert rows(assign_weighted(subset_df, "id", weights, seed=42)) == assignments[:10]
    assert rows(assign_weighted(subset_df, "id", weights, seed=43)) != assignments[:10]


@pytest.mark.parametrize("weights", [[], [0, 0], [2, -1]])
def test_assign_weighted_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        assign_weighted(spark.range(1), "id", weights, seed=1)


def test_sample_per_group_is_unbiased_and_ignores_duplicates(spark):
    population_df = spark.range(10_003).withColumn("group", expr("id div 100"))
    sample = rows(sample_per_group(population_df, "group", "id", size=20, seed=42))
    sample_sizes = Counter((group, population) for group, _, population in sample)
    assert sample_sizes == {(group, 100): 20 for group in range(100)} | {(100, 3): 3}
    lower_half_fraction = statistics.mean(member % 100 < 50 for _, member, _ in sample)
    assert lower_half_fraction == pytest.approx(0.5, abs=0.05)
    duplicated_df = population_df.union(population_df.filter("id % 2 = 0")).repartition(
        5
    )
    assert (
        rows(sample_per_group(duplicated_df, "group", "id", size=20, seed=42)) == sample
    )


def test_shards_are_approximately_balanced(spark):
    sizes = dict(rows(with_shard(spark.range(1000), 5).groupBy("shard").count()))
    assert sorted(sizes) == [0, 1, 2, 3, 4]
    assert all(120 <= size <= 280 for size in sizes.values())
    with pytest.raises(ValueError, match="one shard"):
        with_shard(spark.range(1), 0)
