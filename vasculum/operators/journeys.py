"""Post-process trip clusters: merge trips into journeys and recluster noise specimens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from vasculum.columns import (
    DAY_OFFSET,
    MIN_DAY_OFFSET,
    MAX_DAY_OFFSET,
    NOISE_CLUSTER_ID,
    RECORD_NUMBER,
    SURNAME,
    TRIP_ID,
)
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.numbers import floor_divide, parse_record_number
from vasculum.graphs.components import connected_components, with_component
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import (
    RunningAggregate,
    partition_ordered_groups,
    with_nearest,
)
from vasculum.sources.scratch import materialize


def merge_into_journeys(trips: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group trips with the same surname that overlap or are at most ``max_gap_days`` apart.

    Trips are sessionized by start day: a new journey begins when a trip starts more than ``max_gap_days``
    after all earlier trips have ended.
    """
    intervals = (
        trips.select(TRIP_ID, SURNAME, MIN_DAY_OFFSET, MAX_DAY_OFFSET)
        .dropna()
        .filter(f"{MIN_DAY_OFFSET} <= {MAX_DAY_OFFSET}")
    )
    new_journey_flag = f"IF({MIN_DAY_OFFSET} > try_add(reach, {max_gap_days:d}), 1, 0)"
    sessionized_trips = materialize(
        partition_ordered_groups(intervals, [SURNAME], [MIN_DAY_OFFSET, TRIP_ID])
        .with_running(reach=RunningAggregate("max", MAX_DAY_OFFSET))
        .with_running(earlier_starts=RunningAggregate("sum", new_journey_flag))
        .result()
        .selectExpr(
            *intervals.columns, f"earlier_starts + {new_journey_flag} AS journey"
        )
    )
    journeys = sessionized_trips.groupBy(SURNAME, "journey").agg(
        F.min(TRIP_ID).alias("journey_id"),
        expr("count(*) AS journey_trips"),
        F.min(MIN_DAY_OFFSET).alias("first_day"),
        F.max(MAX_DAY_OFFSET).alias("last_day"),
    )
    return join_hot(sessionized_trips, journeys, [SURNAME, "journey"]).select(
        TRIP_ID, *journeys.columns[2:]
    )


def infer_people_from_nearest_trip(attributed_trips: DataFrame) -> DataFrame:
    """Suggest a person for each unattributed trip from the same surname's nearest attributed trip by start day."""
    dated_trips = attributed_trips.select(
        TRIP_ID, SURNAME, MIN_DAY_OFFSET, "profile_object"
    ).dropna(subset=[SURNAME, MIN_DAY_OFFSET])
    dated_trips = materialize(dated_trips)
    donor_trips = dated_trips.filter("profile_object IS NOT NULL")
    first_donor_per_day = donor_trips.groupBy(SURNAME, MIN_DAY_OFFSET).agg(
        F.min(TRIP_ID).alias(TRIP_ID), min_by("profile_object", TRIP_ID).alias("person")
    )
    people_per_surname = donor_trips.groupBy(SURNAME).agg(
        expr("count(DISTINCT profile_object) AS namesakes")
    )
    matched_trips = with_nearest(
        dated_trips.filter("profile_object IS NULL"),
        first_donor_per_day,
        SURNAME,
        MIN_DAY_OFFSET,
        TRIP_ID,
    )
    return join_hot(matched_trips, people_per_surname, SURNAME).selectExpr(
        TRIP_ID,
        "nearest.person AS suggested_profile",
        f"nearest.{TRIP_ID} AS donor_trip_id",
        f"abs(try_subtract({MIN_DAY_OFFSET}, nearest.{MIN_DAY_OFFSET})) AS days_apart",
        "namesakes",
    )


def regroup_noise(
    specimens: DataFrame, max_days: int = 7, max_number_gap: int = 20
) -> DataFrame:
    """Cluster noise specimens that share a surname and are transitively linked by nearby dates and record numbers.

    Days and record numbers are bucketed into grid cells small enough that all specimens in a cell are neighbours.
    The graph has one node per cell. Adjacent cells are compared by their minimum and maximum record number
    per day, so the comparison cost does not depend on the number of specimens.
    """
    cell_key = [SURNAME, "day_cell", "number_cell"]
    points = materialize(
        specimens.filter(f"{TRIP_ID} = {NOISE_CLUSTER_ID}")
        .select(
            "gbifid",
            SURNAME,
            col(DAY_OFFSET).alias("day"),
            prevent_inlining(parse_record_number(RECORD_NUMBER)).alias("number"),
        )
        .dropna()
        .withColumns(
            {
                "day_cell": floor_divide("day", max_days + 1),
                "number_cell": floor_divide("number", max_number_gap + 1),
            }
        )
    )
    daily_stats = points.groupBy(*cell_key, "day").agg(
        *map(
            expr,
            [
                "min(number) AS low",
                "max(number) AS high",
                "min(gbifid) AS node",
                "count(*) AS size",
            ],
        )
    )
    cells = materialize(
        daily_stats.groupBy(cell_key).agg(
            *map(
                expr,
                [
                    "min(node) AS node",
                    "sum(size) AS size",
                    "collect_list(struct(day, low, high)) AS days",
                ],
            )
        )
    )

    # Probe four of the eight directions so each adjacent pair is generated exactly once.
    neighbour_probes = cells.selectExpr(
        "*", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (day_step, number_step)"
    ).selectExpr(
        SURNAME,
        "day_cell + day_step AS day_cell",
        "number_cell + number_step AS number_cell",
        "node AS other",
        "days AS other_days",
    )
    within_tolerance = f"""exists(days, p -> exists(other_days, q ->
        abs(p.day - q.day) <= {max_days:d} AND greatest(p.low - q.high, q.low - p.high) <= {max_number_gap:d}))"""
    edges = (
        cells.join(neighbour_probes, cell_key)
        .filter(within_tolerance)
        .selectExpr("node AS a", "other AS b")
    )

    cell_components = with_component(cells, "node", connected_components(edges))
    group_stats = cell_components.groupBy("component").agg(
        expr("min(node) AS group_id"),
        expr("sum(size) AS group_size"),
        expr("min(array_min(days.day)) AS first_day"),
        expr("max(array_max(days.day)) AS last_day"),
    )
    grouped_cells = join_hot(
        cell_components.select(*cell_key, "component"), group_stats, "component"
    )
    return join_hot(points, grouped_cells, cell_key).select(
        "gbifid", *group_stats.columns[1:]
    )
