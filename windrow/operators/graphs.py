"""Iterative graph algorithms for batch DataFrames.

Each iteration is written to the shared directory, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from windrow.operators.joins import KeySalter, lookup_join
from windrow.operators.reuse import cached, checkpoint, materialize
from windrow.session import get_shuffle_partitions


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the `score` of each `node` after a fixed number of PageRank iterations.

    `edges` has one row per `source` and `target`, with a `weight`. Every node must appear as a
    source; a null target only declares the node. Scores start uniform and always sum to 1: a
    dangling node distributes its score evenly across all nodes.
    """
    edges = materialize(edges)
    out_weight = F.sum(when(col("target").isNotNull(), col("weight"))).alias("outgoing")
    nodes = materialize(edges.groupBy("source").agg(out_weight))
    num_nodes = max(nodes.count(), 1)
    transitions = lookup_join(edges.dropna(subset="target"), nodes, "source").select(
        "source", "target", (damping * col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = transitions.union(nodes.select("source", "source", lit(0.0)))

    # Salt, partition and sort the edges once, so that iterations shuffle only the scores.
    salter = KeySalter(edges, "source")
    join_keys = ["source", "salt"]
    partitioned = salter.scatter(transitions).repartition(
        get_shuffle_partitions(edges.sparkSession), *join_keys
    )
    scores = nodes.select("source", lit(1 / num_nodes).alias("score"))
    with cached(partitioned.sortWithinPartitions(join_keys)) as transitions:
        for _ in range(iterations):
            contributions = checkpoint(
                transitions.join(salter.replicate(scores).hint("merge"), join_keys)
                .groupBy(col("target").alias("source"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            residual_mass = contributions.agg(1 - F.sum("score")).scalar()
            scores = contributions.withColumn(
                "score", col("score") + residual_mass / num_nodes
            )
    return scores.withColumnRenamed("source", "node")


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the `root` and `depth` of each `node` by following `parent` pointers.

    A root is a node with a null parent, or a parent id with no row of its own. Both results are
    null for a node whose chain leads into a cycle. Pointer jumping doubles the distance covered in
    each iteration, so a chain of a million nodes takes twenty iterations.
    """
    has_parent = col("parent").isNotNull()
    ancestors = materialize(
        parents.select(
            "node",
            coalesce("parent", "node").alias("ancestor"),
            has_parent.cast("long").alias("depth"),
            (~has_parent).alias("done"),
        )
    )
    pending = ancestors.filter(~col("done")).count()
    while pending:
        ancestors = materialize(_jump_pointers(ancestors))
        previous_pending = pending
        pending = ancestors.filter(~col("done")).count()
        # Acyclic chains resolve at least one node per iteration, so the rest lead into cycles.
        if pending == previous_pending:
            break
    done = col("done")
    return ancestors.select(
        "node",
        when(done, col("ancestor")).alias("root"),
        when(done, col("depth")).alias("depth"),
    )


def _jump_pointers(ancestors: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its ancestor's current ancestor."""
    next_hops = ancestors.toDF("ancestor", "next_ancestor", "next_depth", "next_done")
    advanced = lookup_join(
        ancestors.filter(~col("done")), next_hops, "ancestor", "left"
    ).select(
        "node",
        coalesce("next_ancestor", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
        coalesce("next_done", lit(True)).alias("done"),
    )
    return ancestors.filter("done").unionByName(advanced)
