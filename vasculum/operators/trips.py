"""Batch reports on collecting trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import LATITUDE, LONGITUDE, RECORD_NUMBER, SURNAME, TRIP_ID
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.geometry import has_coordinates
from vasculum.functions.identifiers import url
from vasculum.functions.numbers import main_number, parse_record_number
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.scaling.ordered import (
    RunningAggregate,
    partition_ordered_groups,
    with_position,
)

# A trip with more records than this is flagged as large.
LARGE_TRIP_RECORDS = 50


def label_trips(
    trips: DataFrame,
    large_threshold: int = LARGE_TRIP_RECORDS,
    url_prefixes: Addresses = DEFAULT_URL_PREFIXES,
) -> DataFrame:
    """Return a label like "Arn in 1964", a URL and an ``is_large`` flag for each trip."""
    end_year_sql = "IF(year_max <> year_min, '\N{EN DASH}' || year_max, '')"
    return trips.select(
        TRIP_ID,
        expr(f"concat({SURNAME}, ' in ', year_min, {end_year_sql}) AS label"),
        url(url_prefixes.trip, TRIP_ID).alias("url"),
        expr(f"(num_records > {large_threshold:d}) IS TRUE AS is_large"),
    )


def describe_trips(
    attributed_trips: DataFrame,
    specimens: DataFrame,
    url_prefixes: Addresses = DEFAULT_URL_PREFIXES,
) -> DataFrame:
    """Join each trip's summary and attributed person with the actual specimen counts for its trip ID."""
    counts = specimens.groupBy(TRIP_ID).agg(
        expr("count(*) AS listed_specimens"),
        count_if(has_coordinates()).alias("mapped_specimens"),
        expr("count(DISTINCT datasetkey) AS contributing_datasets"),
    )
    summaries = attributed_trips.select(
        TRIP_ID,
        SURNAME,
        "year_min",
        "year_max",
        "num_records",
        "habitat",
        "itinerary",
        "collecting_areas",
        "placenames",
        "regional_units",
        "hascoordinate_count",
        "hascoordinate_pct",
        "profile_object",
        url(url_prefixes.person, "profile_object").alias("profile_url"),
    )
    return summaries.join(counts, TRIP_ID, "left").fillna(0, counts.columns[1:])


def build_itineraries(specimens: DataFrame) -> DataFrame:
    """Number each trip's localities in order of their raw event date, nulls first."""
    stops = filter_clustered_rows(specimens).select(
        TRIP_ID, "gbifid", "locality", "eventdate", "hascoordinate"
    )
    return with_position(stops, [TRIP_ID], ["eventdate", "gbifid"]).select(
        TRIP_ID, "position", *stops.columns[1:]
    )


def localities(specimens: DataFrame) -> DataFrame:
    """Select the columns a georeferencing tool needs for every specimen with a valid trip ID."""
    return filter_clustered_rows(specimens).select(
        TRIP_ID,
        "gbifid",
        "eventdate",
        "recordedby",
        SURNAME,
        "recordnumber",
        main_number(RECORD_NUMBER).alias(RECORD_NUMBER),
        "locality",
        LATITUDE,
        LONGITUDE,
        "catalognumber",
        "scientificname",
    )


def find_number_gaps(specimens: DataFrame) -> DataFrame:
    """Find the gaps in each trip's sequence of collector numbers."""
    numbers = filter_clustered_rows(specimens).select(
        TRIP_ID, prevent_inlining(parse_record_number(RECORD_NUMBER)).alias("number")
    )
    ordered = partition_ordered_groups(
        numbers.dropna().distinct(), [TRIP_ID], ["number"]
    )
    with_previous = ordered.with_running(
        previous=RunningAggregate("max", "number")
    ).result()
    return with_previous.filter("number - previous > 1").selectExpr(
        TRIP_ID,
        "previous + 1 AS first_missing",
        "number - 1 AS last_missing",
        "number - previous - 1 AS missing_count",
    )
