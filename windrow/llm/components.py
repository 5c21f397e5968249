"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never collected: each step is a per-node minimum and a join, so even a node
with a third of all edges adds no extra cost per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from windrow.llm.frames import store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its component.

    `input_edges` has two columns of node ids. Edge direction, duplicates and self-loops are ignored.
    """
    node_columns = input_edges.columns
    edges = input_edges.select(
        greatest(*node_columns).alias("node"), least(*node_columns).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = edges.join(min_neighbours, "node").filter(col("root") != col("least"))
    return (
        joined.select("root", "least")
        .union(min_neighbours)
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_greater", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_greater").alias("lesser"), count("*").alias("n")
    )
    return degrees.filter((col("lesser") == 1) & (col("n") > 1)).count() == 0
