"""Iterative graph traversal to arbitrary depth.

Long chains are traversed by path doubling (pointer jumping). The operators checkpoint between
iterations, so a graph never has to fit in one task and losing an executor costs at most one
iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    every,
    lit,
    struct,
    when,
)

from fleetlens.operators.joins import MAX_BROADCAST_KEYS
from fleetlens.session import materialize, get_shuffle_partition_count

# Number of iterations after which an unfinished search starts adding shortcut edges.
PASSES_WITHOUT_SHORTCUTS = 16
# Shortcuts around a cycle could double indefinitely, so cap their length at 65,536 edges.
_MAX_DOUBLING_STEPS = 16
# Checkpoint the visited nodes as one table at this iteration interval to keep query plans small.
_PASSES_PER_TABLE = 8


def find_chain_heads(
    edges: DataFrame, scope: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Find each node's root, the first ancestor that has no parent.

    ``edges`` has one row per node that has a parent; node ids are local to ``scope``. Adds
    ``head`` (the root) and ``depth`` (the number of edges to it). Both are null if the chain leads
    into a cycle.
    """
    paths = edges.withColumns({"head": col(parent_col), "depth": lit(1)})
    max_depth = 1
    while True:
        paths = materialize(_double_path_length(paths, scope, node_col))
        max_depth = max_depth * 2
        is_resolved = col("depth") < max_depth
        is_newly_resolved = is_resolved & (col("depth") >= max_depth // 2)
        num_pending, num_newly_resolved = paths.agg(
            count_if(~is_resolved), count_if(is_newly_resolved)
        ).first()
        # An acyclic chain also has a node at every smaller depth, so if an iteration resolves no
        # new paths, all pending paths must lead into cycles.
        if not num_pending or not num_newly_resolved:
            return paths.withColumns(
                {name: when(is_resolved, col(name)) for name in ("head", "depth")}
            )


def _double_path_length(
    paths: DataFrame, scope: Sequence[str], node_col: str
) -> DataFrame:
    next_hops = paths.select(
        *scope, struct("head", "depth").alias("onward"), col(node_col).alias("head")
    )
    updates = {
        "head": coalesce("onward.head", "head"),
        "depth": col("depth") + coalesce("onward.depth", lit(0)),
    }
    return (
        paths.join(next_hops, [*scope, "head"], "left")
        .withColumns(updates)
        .drop("onward")
    )


def find_reachable_nodes(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes``, including the start nodes themselves.

    ``edges`` has parent, child and rank columns, in that order. Cycles are allowed, and edges with
    a null endpoint are ignored. Each iteration of the breadth-first search expands only the
    frontier, which is broadcast while it is small to avoid shuffling the edges. Long searches also
    apply path doubling along each node's lowest-ranked parent, so even a chain of a million edges
    takes only a few dozen iterations.
    """
    ranked_edges = materialize(
        edges.toDF("parent", "node", "rank").filter("parent != node")
    )
    edges = ranked_edges.drop("rank")
    visited = frontier = _checkpoint_for_union(
        start_nodes.toDF("node").dropna().distinct()
    )
    iteration = 0
    num_partitions = get_shuffle_partition_count(start_nodes.sparkSession)
    while frontier_size := frontier.count():
        parents = frontier.toDF("parent")
        parents = broadcast(parents) if frontier_size <= MAX_BROADCAST_KEYS else parents
        neighbors = edges.join(parents, "parent")
        iteration = iteration + 1
        if iteration == PASSES_WITHOUT_SHORTCUTS:
            first_parent = F.min(struct("rank", "parent"))["parent"].alias("parent")
            shortcuts = ranked_edges.groupBy("node").agg(first_parent)
        if 0 <= iteration - PASSES_WITHOUT_SHORTCUTS < _MAX_DOUBLING_STEPS:
            next_hops = shortcuts.select(col("node").alias("via"), "parent")
            shortcuts = shortcuts.withColumnRenamed("parent", "via").join(
                next_hops, "via"
            )
            shortcuts = _checkpoint_for_union(
                shortcuts.select("parent", "node").filter("parent != node")
            )
            edges = edges.union(shortcuts)
            neighbors = neighbors.union(
                shortcuts.join(visited.toDF("parent"), "parent")
            )
        flagged = neighbors.selectExpr("node", "true AS is_new").union(
            visited.selectExpr("node", "false")
        )
        new_nodes = (
            flagged.groupBy("node")
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
        )
        frontier = _checkpoint_for_union(new_nodes.select("node"))
        visited = visited.union(frontier)
        if iteration % _PASSES_PER_TABLE == 0:
            visited = _checkpoint_for_union(visited.coalesce(num_partitions))
    return visited


def _checkpoint_for_union(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, then add a projection to drop any leftover constraints on missing columns."""
    return materialize(df.withColumn("_spare", lit(True))).drop("_spare")


def transitive_closure(
    links: DataFrame, scope: Sequence[str], start: str, end: str
) -> DataFrame:
    """Return all pairs of distinct nodes joined by a path, with the shortest length as ``depth``.

    Any shortest path longer than ``max_depth`` starts with a shortest path of exactly
    ``max_depth``, so only that frontier is extended and only new pairs are stored. The frontier is
    extended by single edges, or by all known paths when the graph is sparse enough that the join
    produces few redundant rows.
    """
    pair_key = [*scope, start, end]
    is_not_self_loop = col(start) != col(end)
    edges = materialize(
        links.filter(is_not_self_loop)
        .select(*pair_key, lit(1).alias("depth"))
        .distinct()
    )
    closure, new_pairs, max_depth = edges, edges, 1
    closure_size = frontier_size = edge_count = edges.count()
    while frontier_size:
        frontier = (
            new_pairs.filter(col("depth") == max_depth)
            .drop("depth")
            .withColumnRenamed(end, "via")
        )
        next_hops = closure.withColumnRenamed(start, "via")
        stride = max_depth
        if (
            max_depth == 1
            or frontier_size > edge_count
            or _count_join_rows(frontier, next_hops, scope) > 2 * closure_size
        ):
            next_hops = edges.withColumnRenamed(start, "via")
            stride = 1
        extended = (
            frontier.join(next_hops, [*scope, "via"])
            .filter(is_not_self_loop)
            .groupBy(pair_key)
        )
        shortest = extended.agg((F.min("depth") + max_depth).alias("depth"))
        new_pairs = materialize(shortest.join(closure, pair_key, "left_anti"))
        max_depth = max_depth + stride
        num_added, frontier_size = new_pairs.agg(
            count("*"), count_if(col("depth") == max_depth)
        ).first()
        closure = closure.union(new_pairs)
        closure_size = closure_size + num_added
    return closure


def _count_join_rows(
    frontier: DataFrame, next_hops: DataFrame, scope: Sequence[str]
) -> int:
    join_key = [*scope, "via"]
    return (
        frontier.join(next_hops.groupBy(join_key).count(), join_key)
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
