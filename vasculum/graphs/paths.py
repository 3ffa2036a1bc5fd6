"""Multi-source shortest paths.

A graph is a single table ``(node, target, distance, via)``. *Edge* rows have a target and are stored in both
directions. *Candidate* rows have a null target and record a tentative distance to the node through ``via``. A node
with one shortest path propagates that path's ``via``; a *junction*, with several tied paths, propagates its own ID.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize, release

_PATH_COLUMNS = ["node", "distance", "via"]


def find_shortest_paths(graph: DataFrame) -> DataFrame:
    """Return ``(node, distance, via)`` rows for all shortest paths to every reachable node.

    Each iteration settles the nearest nodes, regardless of degree, and contracts a third of the nodes on every chain.
    The iteration count is at most the number of distinct distances, and logarithmic in it for chains and trees.
    """
    settled, contracted = [], []
    while True:
        frontier, unsettled = _advance_frontier(
            graph, _get_min_tentative_distance(graph)
        )
        settled.append(frontier)
        if contracted:
            release(graph)
        if unsettled.filter("target IS NULL").isEmpty():
            return _restore_contracted_paths(settled, contracted)
        removed, graph = _contract_chain_nodes(unsettled, seed=len(contracted))
        contracted.append(removed)
        release(unsettled)


def get_outgoing_paths(paths: DataFrame) -> DataFrame:
    """Return one row per node with its distance and, as ``onward``, the ``via`` reference it propagates."""
    return paths.groupBy("node", "distance").agg(
        expr("IF(count(*) = 1, min(via), node) AS onward")
    )


def _get_min_tentative_distance(graph: DataFrame) -> int | None:
    nearest = (
        graph.filter("target IS NULL").select("distance").orderBy("distance").first()
    )
    return nearest and nearest.distance


def _advance_frontier(
    graph: DataFrame, least: int | None
) -> tuple[DataFrame, DataFrame]:
    """Settle the nodes at tentative distance ``least``. Return their paths and the graph without those nodes."""
    candidates = graph.filter("target IS NULL").select(_PATH_COLUMNS)
    frontier = materialize(candidates.filter(col("distance") == least).distinct())
    settled_nodes = get_outgoing_paths(frontier).withColumnRenamed("distance", "so_far")
    pruned_graph = join_hot(
        graph, settled_nodes.selectExpr("node AS target"), "target", "left_anti"
    )
    remaining = (
        join_hot(pruned_graph, settled_nodes, "node", "left")
        .filter("onward IS NULL OR target IS NOT NULL")
        .selectExpr(
            "IF(onward IS NULL, node, target) AS node",
            "IF(onward IS NULL, target, NULL) AS target",
            "distance + coalesce(so_far, 0) AS distance",
            "coalesce(onward, via) AS via",
        )
    )
    return frontier, materialize(remaining)


def _contract_chain_nodes(graph: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract some nodes of degree at most two. Return their rows and the graph with shortcuts replacing them.

    A node is selected if its random rank is below its neighbours', so the selected nodes form an independent set. A
    node with only candidate rows is always selected; otherwise each distinct distance among them costs an iteration.
    """
    is_local_minimum = (
        f"bool_and(target IS NULL OR xxhash64({seed}, node) < xxhash64({seed}, target))"
    )
    is_selected = expr(f"count(target) <= 2 AND {is_local_minimum} AS chosen")
    selected_nodes = (
        graph.groupBy("node").agg(is_selected).filter("chosen").select("node")
    )
    removed = materialize(join_hot(graph, selected_nodes, "node"))

    out_edges = removed.filter("target IS NOT NULL").selectExpr(
        "node", "target AS exit", "distance AS length"
    )
    shortcuts = (
        join_hot(removed, out_edges, "node")
        .filter("target IS DISTINCT FROM exit")
        .selectExpr("exit AS node", "target", "distance + length AS distance", "via")
    )
    remaining = join_hot(graph, removed.select("node").distinct(), "node", "left_anti")
    remaining = join_hot(
        remaining, out_edges.selectExpr("node AS target"), "target", "left_anti"
    )
    contracted_graph = (
        remaining.unionByName(shortcuts)
        .groupBy("node", "target", "via")
        .agg(F.min("distance").alias("distance"))
    )
    return removed, materialize(contracted_graph)


def _restore_contracted_paths(
    settled: list[DataFrame], contracted: list[DataFrame]
) -> DataFrame:
    """Return the settled paths plus paths to contracted nodes, derived from their neighbours in reverse order.

    The settled paths are joined once up front, so each iteration joins only against the few nodes contracted after it.
    """
    paths = materialize(reduce(DataFrame.union, settled))
    if not contracted:
        return paths
    removed_by_step = (
        removed.withColumn("step", lit(step)) for step, removed in enumerate(contracted)
    )
    relaxed = materialize(_relax_edges(reduce(DataFrame.union, removed_by_step), paths))
    restored_paths = paths.limit(0)
    for step in reversed(range(len(contracted))):
        removed = relaxed.filter(col("step") == step)
        candidates = (
            _relax_edges(removed, restored_paths)
            .filter("target IS NULL")
            .select(_PATH_COLUMNS)
            .distinct()
        )
        min_distances = candidates.groupBy("node").agg(
            F.min("distance").alias("distance")
        )
        restored_paths = restored_paths.union(
            materialize(join_hot(candidates, min_distances, ["node", "distance"]))
        )
    return paths.union(restored_paths)


def _relax_edges(graph: DataFrame, paths: DataFrame) -> DataFrame:
    """Convert each edge whose target appears in ``paths`` into a candidate path to its source node."""
    edges = graph.filter("target IS NOT NULL")
    joined = join_hot(
        edges,
        get_outgoing_paths(paths).toDF("target", "so_far", "onward"),
        "target",
        "left",
    )
    candidate_columns = {
        "target": expr("IF(onward IS NULL, target, NULL)"),
        "distance": expr("distance + coalesce(so_far, 0)"),
        "via": expr("coalesce(onward, via)"),
    }
    return (
        joined.withColumns(candidate_columns)
        .select(graph.columns)
        .union(graph.filter("target IS NULL"))
    )
