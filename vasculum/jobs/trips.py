"""Trip reporting jobs. Jobs that accept ``trip_ids`` default to all trips.

``built`` is the output path of a previous build. If set, its tables are read instead of the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vasculum.columns import TRIP_ID
from vasculum.operators import encounters, journeys, summaries, trips
from vasculum.operators.cleaning import filter_by_values
from vasculum.plans.collection import Collection, Source
from vasculum.plans.published import open_collection
from vasculum.sources.formats import TSV
from vasculum.sources.stored import store


def trip_report(
    spark: SparkSession,
    source: Source,
    *,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None
) -> DataFrame:
    """Report each trip's years, size, descriptions, coordinate coverage, attributed person and specimen counts."""
    collection = open_collection(spark, source, built)
    trips_df = filter_by_values(collection.attributed_trips, TRIP_ID, trip_ids)
    return trips.describe_trips(
        trips_df,
        filter_by_values(collection.specimens, TRIP_ID, trip_ids),
        collection.addresses,
    )


def trip_labels(
    spark: SparkSession, source: Source, *, large_above: int = trips.LARGE_TRIP_RECORDS
) -> DataFrame:
    """List all trips with a display label, a URL and an ``is_large`` flag."""
    collection = Collection.of(spark, source)
    return trips.label_trips(collection.trips, large_above, collection.addresses)


def trip_itinerary(
    spark: SparkSession,
    source: Source,
    *,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None
) -> DataFrame:
    """List the localities of each trip in date order."""
    return trips.build_itineraries(
        filter_by_values(
            open_collection(spark, source, built).specimens, TRIP_ID, trip_ids
        )
    )


def record_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps in each trip's collector number sequence, which suggest specimens not yet digitised."""
    return trips.find_number_gaps(Collection.of(spark, source).specimens)


def merge_trip_fragments(
    spark: SparkSession, source: Source, *, max_gap_days: int = 7
) -> DataFrame:
    """Group a collector's overlapping or adjacent trips into journeys."""
    return journeys.merge_into_journeys(
        Collection.of(spark, source).trips, max_gap_days
    )


def suggest_trip_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a profile for each unattributed trip from the closest attributed trip by date with the same surname."""
    return journeys.infer_people_from_nearest_trip(
        Collection.of(spark, source).attributed_trips
    )


def regroup_noise_specimens(
    spark: SparkSession, source: Source, *, max_days: int = 7, max_numbers: int = 20
) -> DataFrame:
    """Find candidate trips among the specimens that trip clustering labelled as noise."""
    return journeys.regroup_noise(
        Collection.of(spark, source).specimens, max_days, max_numbers
    )


def rebuild_trip_summaries(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Recompute trip summaries from the specimens, for use as input where a summary is missing or stale."""
    collection = Collection.of(spark, source)
    return store(
        summaries.summarise_trips(collection.specimens, collection.trips), output, TSV
    )


def trip_encounters(
    spark: SparkSession, source: Source, *, max_days: int = 30, max_km: float = 10
) -> DataFrame:
    """Find trip pairs with specimens within ``max_days`` and ``max_km``, which can help georeference each other."""
    return encounters.find_encounters(
        Collection.of(spark, source).specimens, max_days, max_km
    )
