"""Connected components by iterative graph contraction.

Each iteration shuffles the edges by node and merges the connected nodes within each partition, producing
a smaller graph. Nodes merge into the lowest-ranked node under a random ranking, so each iteration removes a
constant fraction of the nodes even on a chain, and the iteration count is logarithmic in the size of the largest
component (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from vasculum.graphs.in_task import local_leaders
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Nodes that have only self-loops are excluded.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b"))
    contractions = []
    while not edges.isEmpty():
        contractions.append(
            materialize(_select_representatives(edges, seed=len(contractions)))
        )
        edges, previous_edges = (
            materialize(_contract_edges(edges, contractions[-1])),
            edges,
        )
        release(previous_edges)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for representatives in reversed(contractions):
        labels = with_component(
            representatives.toDF("node", "leader"), "leader", labels
        ).drop("leader")
    return labels


def with_component(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. Unlabelled nodes form singleton components."""
    joined = join_hot(df, labels.toDF(node_column, "component"), node_column, "left")
    return joined.select(
        *df.columns, coalesce("component", node_column).alias("component")
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # Rebalancing splits a high-degree node's edges across tasks; the aggregation picks one of their candidates.
    partitioned = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
        "rebalance", "a"
    )
    ranked = partitioned.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
    )
    candidates = ranked.mapInArrow(
        local_leaders, edges.toDF("node", "component").schema
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(component, xxhash64({seed}, component)) AS component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped_edges = join_hot(
        join_hot(edges, representatives.toDF("a", "x"), "a"),
        representatives.toDF("b", "y"),
        "b",
    )
    return (
        mapped_edges.filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
