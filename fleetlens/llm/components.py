"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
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
    when,
)

from fleetlens.llm.frames import join_groups, lookup, stored


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each node's ``id`` and ``component`` from a two-column edge list.

    A component is labelled by its smallest id, which has no row in the result. Self-loops and edges
    with a null endpoint are ignored. No step collects an adjacency list, and the number of edges
    never grows.
    """
    endpoints = "one", "other"
    edges = pairs.toDF(*endpoints).select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = stored(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.toDF("id", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``, defaulting to the id itself if unmatched."""
    joined_df = df.join(lookup(components), "id", "left")
    return joined_df.withColumn("component", coalesce("component", "id"))


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Find components in memory, so a task can emit one edge per node instead of all its edges."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        src, dst = root[src], root[dst]
        src, dst = src[src != dst], dst[src != dst]
    return root


def _find_min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_groups(
        edges, _find_min_neighbours(edges, "low"), "low", how="left"
    )
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_groups(edges, _find_min_neighbours(edges, "high"), "high")
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.filter("is_high = 1 AND n > 1").count() == 0
