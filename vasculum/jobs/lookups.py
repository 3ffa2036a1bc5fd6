"""Jobs that serve user lookup requests. Without parameters, each job serves all stored requests.

Set ``built`` to the output path of an earlier build to read its tables instead of the inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vasculum.columns import SURNAME, TRIP_ID
from vasculum.operators import lookups
from vasculum.operators.cleaning import filter_by_values
from vasculum.plans.collection import Source
from vasculum.plans.published import open_collection


def specimen_locator(
    spark: SparkSession,
    source: Source,
    *,
    surname: str | None = None,
    number: str | None = None,
    year: int | None = None,
    built: str | None = None,
) -> DataFrame:
    """Locate specimens by collector surname, record number and year."""
    collection = open_collection(spark, source, built)
    requests = collection.requests(
        "locate", collector_surname=surname, record_number=number, year=year
    )
    specimens = collection.occurrences
    if surname is not None:
        specimens = specimens.filter((col(SURNAME) == surname) & (col("year") == year))
    return lookups.locate_specimens(specimens, requests, collection.addresses)


def fuzzy_specimen_locator(
    spark: SparkSession,
    source: Source,
    *,
    surname: str | None = None,
    number: str | None = None,
    year: int | None = None,
    built: str | None = None,
) -> DataFrame:
    """Find fuzzy matches for locate requests that failed because of a misspelt surname or an off-by-one year."""
    collection = open_collection(spark, source, built)
    requests = collection.requests(
        "locate", collector_surname=surname, record_number=number, year=year
    )
    return lookups.locate_fuzzy_matches(collection.occurrences, requests)


def who_was_there(
    spark: SparkSession,
    source: Source,
    *,
    year: int | None = None,
    built: str | None = None,
) -> DataFrame:
    """List the trips active in a given year."""
    collection = open_collection(spark, source, built)
    trips = (
        collection.trips
        if year is None
        else collection.trips.filter(f"{year:d} BETWEEN year_min AND year_max")
    )
    return lookups.find_trips_in_years(
        trips, collection.requests("who_was_there", year=year), collection.addresses
    )


def collectors_by_year(
    spark: SparkSession, source: Source, *, built: str | None = None
) -> DataFrame:
    """List the active collectors and their attributed profiles for each year that has specimens."""
    collection = open_collection(spark, source, built)
    return lookups.find_collectors_in_years(
        collection.attributed_trips, collection.occurrences
    )


def trip_occurrences(
    spark: SparkSession,
    source: Source,
    *,
    trip_id: int | None = None,
    built: str | None = None,
) -> DataFrame:
    """List all specimens in the requested trips. Trip id -1 selects unclustered (noise) specimens."""
    collection = open_collection(spark, source, built)
    specimens = filter_by_values(
        collection.specimens, TRIP_ID, None if trip_id is None else [trip_id]
    )
    return lookups.find_trip_specimens(
        specimens, collection.requests("trip", cluster_id=trip_id)
    )


def specimen_details(
    spark: SparkSession,
    source: Source,
    *,
    specimen_ids: Sequence[int] | None = None,
    built: str | None = None,
) -> DataFrame:
    """Return the description, links and trip context of each specimen, optionally filtered by ``specimen_ids``."""
    collection = open_collection(spark, source, built)
    return lookups.describe_specimens(
        filter_by_values(collection.specimens, "gbifid", specimen_ids),
        collection.addresses,
    )
