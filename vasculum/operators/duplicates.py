"""Detect and group duplicate specimens.

A *gathering* is the set of specimens with the same valid trip ID and event key: sheets made from one plant
and sent to several collections. Specimens are also linked when one cites the other's catalogue number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, explode, expr, lit, struct

from vasculum.columns import TRIP_ID
from vasculum.functions.geometry import has_usable_coordinates
from vasculum.functions.text import split_distinct_items
from vasculum.graphs.components import connected_components, with_component
from vasculum.graphs.nearest import find_nearest_labels
from vasculum.operators.cleaning import valid_trip_id, filter_unique_keys
from vasculum.operators.keys import EVENT_FIELDS, composite_key, build_key_table
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

_GATHERING_KEY = [TRIP_ID, "event_key"]
_DATASETS_PER_CHUNK = 64


def _build_specimen_keys(specimens: DataFrame, *columns: str) -> DataFrame:
    flagged_specimens = specimens.withColumn("located", has_usable_coordinates())
    return build_key_table(
        flagged_specimens,
        EVENT_FIELDS,
        [TRIP_ID, "datasetkey", "located", *columns],
        key_column="event_key",
    )


def shared_gatherings(specimens: DataFrame) -> DataFrame:
    """Return gatherings that appear in two or more datasets, with their distinct scientific names."""
    gathering_stats = (
        _build_specimen_keys(specimens, "scientificname")
        .groupBy(_GATHERING_KEY)
        .agg(
            expr("count(*) AS specimens"),
            expr("count(DISTINCT datasetkey) AS datasets"),
            expr("count_if(located) AS located_specimens"),
            expr("sort_array(collect_set(scientificname)) AS scientific_names"),
        )
    )
    return gathering_stats.filter("datasets > 1").selectExpr(
        "*", "size(scientific_names) > 1 AS names_conflict"
    )


def find_overlapping_datasets(specimens: DataFrame) -> DataFrame:
    """Find dataset pairs that share gatherings, and count how often only one of the two has coordinates.

    To avoid a specimen-level self-join, each gathering is first aggregated to a list with one entry per dataset,
    and gatherings with the same trip and list are collapsed into one row. Only dataset pairs that appear in the
    result are generated. Long lists are chunked to distribute pair generation across tasks.
    """
    gathering_datasets = (
        _build_specimen_keys(specimens.filter("datasetkey IS NOT NULL"))
        .groupBy(*_GATHERING_KEY, "datasetkey")
        .agg(expr("bool_or(located) AS located"))
    )
    dataset_chunks = (
        gathering_datasets.groupBy(_GATHERING_KEY)
        .agg(expr("sort_array(collect_list(struct(datasetkey, located))) AS holders"))
        .filter("size(holders) > 1")
        .selectExpr(
            "*",
            f"explode(sequence(1, size(holders) - 1, {_DATASETS_PER_CHUNK})) AS start",
        )
        .groupBy(TRIP_ID, expr("slice(holders, start, size(holders)) AS holders"))
        .agg(expr("count(*) AS gatherings"))
    )
    dataset_pairs = dataset_chunks.selectExpr(
        "*", f"posexplode(slice(holders, 1, {_DATASETS_PER_CHUNK})) AS (place, a)"
    ).selectExpr(
        TRIP_ID,
        "gatherings",
        "a",
        "explode(slice(holders, place + 2, size(holders))) AS b",
    )
    return dataset_pairs.groupBy(
        expr("a.datasetkey AS dataset_a"), expr("b.datasetkey AS dataset_b")
    ).agg(
        expr("sum(gatherings) AS shared_gatherings"),
        expr(f"count(DISTINCT {TRIP_ID}) AS shared_trips"),
        expr("sum(IF(a.located AND NOT b.located, gatherings, 0)) AS a_can_give"),
        expr("sum(IF(b.located AND NOT a.located, gatherings, 0)) AS b_can_give"),
    )


def _gathering_node() -> Column:
    return concat(lit("g"), valid_trip_id(), lit(" "), composite_key())


def _specimen_node() -> Column:
    return expr("'s' || gbifid")


def _build_citation_edges(specimens: DataFrame, endpoint: Column) -> DataFrame:
    """Build edges between the ``endpoint`` values of citing (``a``) and cited (``b``) specimens.

    Citations of non-unique catalogue numbers are ignored.
    """
    citing = specimens.filter("othercatalognumbers IS NOT NULL").select(
        endpoint.alias("a"),
        explode(split_distinct_items("othercatalognumbers")).alias("catalognumber"),
    )
    catalogue_entries = specimens.select("catalognumber", endpoint.alias("b"))
    cited = join_hot(
        catalogue_entries, citing.select("catalognumber").distinct(), "catalognumber"
    )
    return join_hot(
        citing, filter_unique_keys(cited, "catalognumber"), "catalognumber"
    ).select("a", "b")


def find_duplicate_groups(specimens: DataFrame) -> DataFrame:
    """Group specimens into connected components linked by gatherings and citations.

    Each gathering is collapsed into a single node, so large gatherings do not add nodes to the graph.
    """
    node = coalesce(_gathering_node(), _specimen_node())
    components = connected_components(_build_citation_edges(specimens, node))
    members = with_component(
        specimens.select("gbifid", "datasetkey", node.alias("node")), "node", components
    )
    members = materialize(members.drop("node"))
    group_stats = members.groupBy("component").agg(
        expr("min(gbifid) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(DISTINCT datasetkey) AS group_datasets"),
    )
    return join_hot(members.drop("datasetkey"), group_stats, "component").drop(
        "component"
    )


def propagate_attributions(attributed_specimens: DataFrame) -> DataFrame:
    """Suggest a person for unattributed specimens from the nearest attributed specimens in the duplicate graph.

    Edge weights are in half steps: 2 for a citation, and 1 from a specimen to its gathering's hub node.
    Only specimens with a citation edge become nodes, since the rest are reachable only through their hub.
    """
    specimens = materialize(
        attributed_specimens.select(
            "gbifid",
            "profile_id",
            "catalognumber",
            "othercatalognumbers",
            _specimen_node().alias("node"),
            _gathering_node().alias("hub"),
        )
    )
    citations = _build_citation_edges(specimens, struct("node", "hub", "profile_id"))
    outgoing_edges = materialize(
        citations.selectExpr("stack(2, a, b, b, a) AS (a, b)").filter(
            "a.profile_id IS NULL"
        )
    )

    hub_edges = (
        outgoing_edges.filter("a.hub IS NOT NULL")
        .selectExpr("a.node AS a", "a.hub AS b", "1 AS length")
        .distinct()
    )
    specimen_edges = outgoing_edges.filter(
        "b.profile_id IS NULL AND a.node < b.node"
    ).selectExpr("a.node", "b.node", "2")
    unattributed = specimens.filter("profile_id IS NULL")
    seed_specimens = join_hot(
        specimens.filter("profile_id IS NOT NULL"),
        unattributed.select("hub").distinct(),
        "hub",
    )
    hub_seeds = seed_specimens.selectExpr(
        "hub AS node", "1 AS distance", "profile_id AS label"
    )
    seeds = hub_seeds.union(
        outgoing_edges.filter("b.profile_id IS NOT NULL").selectExpr(
            "a.node", "2", "b.profile_id"
        )
    )

    nearest_labels = find_nearest_labels(hub_edges.union(specimen_edges), seeds)
    node_labels = materialize(
        nearest_labels.selectExpr(
            "node", "struct(distance, labels, lowest_label) AS found"
        )
    )
    with_node_labels = unattributed.join(
        node_labels.toDF("node", "own"), "node", "left"
    )
    return (
        join_hot(with_node_labels, node_labels.toDF("hub", "shared"), "hub", "left")
        .selectExpr("gbifid", "coalesce(own, shared) AS found")
        .filter("found IS NOT NULL")
        .selectExpr(
            "gbifid",
            "(found.distance + 1) DIV 2 AS steps",
            "found.labels AS people",
            "IF(found.labels = 1, found.lowest_label, NULL) AS suggested_profile",
        )
    )
