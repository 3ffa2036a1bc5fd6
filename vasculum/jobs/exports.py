"""Per-trip exports for external tools. Use ``vasculum.sources.exports.fetch_trip_export`` to read one trip's export.

Without ``trip_ids``, all trips are exported. Set ``built`` to the output path of an earlier build to read its tables
instead of the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vasculum.columns import TRIP_ID
from vasculum.operators.attribution import trip_claims
from vasculum.operators.cleaning import (
    filter_clustered_rows,
    filter_by_values,
    repair_ids,
)
from vasculum.operators.trips import localities
from vasculum.plans.collection import Source
from vasculum.plans.published import open_collection
from vasculum.scaling.joins import join_hot
from vasculum.sources.exports import write_trip_exports
from vasculum.sources.schemas import InputError
from vasculum.sources.scratch import materialize


def export_trip_localities(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    shelves: int | None = None,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export every trip's localities for georeferencing."""
    specimens = filter_by_values(
        open_collection(spark, source, built).specimens, TRIP_ID, trip_ids
    )
    return write_trip_exports(localities(specimens), output, shelves)


def export_trip_claims(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    shelves: int | None = None,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None,
) -> DataFrame:
    """Export claims that attribute all specimens in each trip to the trip's consensus collector.

    If the source has a ``trip_assignments`` table mapping trip id to ``profile``, those assignments are exported
    instead. Raises ``InputError`` before writing any output if a trip is assigned more than one profile.
    """
    collection = open_collection(spark, source, built)
    specimens = filter_by_values(collection.specimens, TRIP_ID, trip_ids)
    if "trip_assignments" in collection.inputs:
        trip_profiles = _parse_assignments(
            filter_by_values(
                repair_ids(collection.inputs.read("trip_assignments")),
                TRIP_ID,
                trip_ids,
            )
        )
        specimens = join_hot(
            specimens, trip_profiles.select(TRIP_ID), TRIP_ID, "left_semi"
        )
    else:
        trip_profiles = materialize(
            filter_by_values(collection.consensus, TRIP_ID, trip_ids)
        )
    return write_trip_exports(trip_claims(specimens, trip_profiles), output, shelves)


def _parse_assignments(assignments: DataFrame) -> DataFrame:
    trip_profiles = materialize(
        filter_clustered_rows(assignments)
        .selectExpr(TRIP_ID, "profile AS profile_object")
        .distinct()
    )
    conflict_count, first_trip_id = (
        trip_profiles.groupBy(TRIP_ID)
        .count()
        .filter("count > 1")
        .selectExpr("count(*)", f"min({TRIP_ID})")
        .first()
    )
    if conflict_count:
        raise InputError(
            f"trip_assignments gives {conflict_count} trip(s) more than one profile, first trip {first_trip_id}"
        )
    return trip_profiles
