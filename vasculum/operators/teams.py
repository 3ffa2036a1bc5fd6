"""Collector collaboration networks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, sort_array

from vasculum.functions.text import split_distinct_items
from vasculum.graphs.components import connected_components, with_component
from vasculum.graphs.unions import compute_union_sizes
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize


def build_team_networks(specimens: DataFrame) -> DataFrame:
    """Return the specimen count, distinct partner count and network of every collector named in a team.

    Teams are deduplicated first. Each member is linked to the team's first member to avoid pairwise edges.
    """
    raw_team_counts = specimens.groupBy(
        col("recordedby_team_familynames").alias("team")
    ).count()
    teams = raw_team_counts.groupBy(
        sort_array(split_distinct_items(lower("team"))).alias("names")
    ).agg(expr("sum(count) AS specimens"))
    keyed_teams = teams.selectExpr(
        "*",
        "sha2(array_join(names, ';'), 256) AS team_id",
        "get(names, 0) AS first_name",
    )
    members = materialize(
        keyed_teams.selectExpr(
            "team_id", "first_name", "specimens", "explode(names) AS collector"
        )
    )

    neighbourhood_sizes = compute_union_sizes(
        members.selectExpr("collector AS owner", "team_id AS set_id"),
        members.selectExpr("team_id AS set_id", "collector AS member"),
    )
    components = connected_components(
        members.selectExpr("collector AS a", "first_name AS b")
    )
    totals = members.groupBy("collector").agg(expr("sum(specimens) AS specimens"))
    collectors = with_component(totals, "collector", components)
    networks = collectors.groupBy("component").agg(
        expr("min(collector) AS network_id"), expr("count(*) AS network_size")
    )
    stats = collectors.join(
        neighbourhood_sizes.selectExpr("owner AS collector", "size - 1 AS partners"),
        "collector",
    )
    return join_hot(stats, networks, "component").drop("component")
