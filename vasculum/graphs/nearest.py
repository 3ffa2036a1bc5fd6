"""Find the nearest seed labels for each node in a graph.

Labels are not propagated along edges, since a high-degree node would copy all of its labels to every neighbour.
Instead, each node stores only a ``via`` reference to either an *origin*, which identifies the labels of one seed
node, or a *junction*, where several shortest paths merge. The labels for each reference are counted at the end.
"""

from pyspark.sql import DataFrame

from vasculum.graphs.paths import get_outgoing_paths, find_shortest_paths
from vasculum.graphs.unions import compute_union_sizes
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

# Junctions with more incoming paths than this get their own label set, to avoid propagating those paths downstream.
_WIDE_JUNCTION = 16


def find_nearest_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance``, count of nearest ``labels`` and ``lowest_label``.

    ``edges`` has undirected rows ``(a, b, length)`` and ``seeds`` has rows ``(node, distance, label)``.
    Lengths must be positive integers, and node IDs must be strings that do not start with a digit.
    """
    origins = materialize(
        seeds.selectExpr(
            "node", "bigint(distance)", "distance || node AS via", "label"
        ).distinct()
    )
    directed_edges = edges.filter("a <> b").selectExpr(
        "stack(2, a, b, b, a) AS (node, target)", "bigint(length) AS distance"
    )
    candidates = origins.drop("label").distinct()
    paths = find_shortest_paths(
        materialize(directed_edges.unionByName(candidates, allowMissingColumns=True))
    )

    owner_sets, members = _build_label_sets(
        paths, origins.selectExpr("via AS set_id", "label AS member")
    )
    label_counts = join_hot(
        get_outgoing_paths(paths).withColumnRenamed("onward", "owner"),
        compute_union_sizes(owner_sets, members),
        "owner",
    )
    return label_counts.selectExpr(
        "node", "distance", "size AS labels", "lowest AS lowest_label"
    )


def _build_label_sets(
    paths: DataFrame, origin_labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from origins and junctions to label sets, and the members of those sets."""
    junctions = (
        paths.groupBy("node")
        .count()
        .filter("count > 1")
        .selectExpr("node", f"count > {_WIDE_JUNCTION} AS wide")
    )
    links = materialize(
        join_hot(paths, junctions, "node").selectExpr("node AS owner", "wide", "via")
    )
    # Pointer jumping: each iteration replaces a link to a junction with that junction's links, halving the depth.
    # Narrow junctions stop at wide ones, while wide junctions resolve every link back to the origins.
    while True:
        next_links = links.selectExpr(
            "owner AS via",
            "explode(array_distinct(array(wide, true))) AS wide",
            "via AS next",
        )
        expanded = join_hot(links, next_links, ["via", "wide"])
        if expanded.isEmpty():
            break
        resolved = join_hot(
            links,
            next_links.select("via", "wide").distinct(),
            ["via", "wide"],
            "left_anti",
        )
        links = materialize(
            expanded.selectExpr("owner", "wide", "next AS via")
            .unionByName(resolved)
            .distinct()
        )

    wide_junction_labels = join_hot(
        links.filter("wide").selectExpr("owner", "via AS set_id"),
        origin_labels,
        "set_id",
    )
    members = materialize(
        origin_labels.union(wide_junction_labels.select("owner", "member").distinct())
    )
    self_links = members.selectExpr("set_id AS owner", "set_id").distinct()
    return self_links.union(links.filter("NOT wide").select("owner", "via")), members
