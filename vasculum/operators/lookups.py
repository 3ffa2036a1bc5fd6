"""Batch lookups of specimens and trips, implemented as joins against a table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from vasculum.addresses import DEFAULT_URL_PREFIXES, Addresses
from vasculum.columns import (
    LATITUDE,
    LONGITUDE,
    NOISE_CLUSTER_ID,
    RECORD_NUMBER,
    SURNAME,
    TRIP_ID,
)
from vasculum.functions.identifiers import link, url
from vasculum.functions.numbers import main_number
from vasculum.operators.cleaning import repair_ids
from vasculum.scaling.intervals import range_join
from vasculum.scaling.joins import join_hot

_EVENT_KEY = ["surname", "number", "year"]


def _get_requested_events(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter(
        "collector_surname IS NOT NULL AND record_number IS NOT NULL AND year IS NOT NULL"
    )
    record_number = main_number("record_number").alias("number")
    return valid_requests.select(
        "request_id", col("collector_surname").alias("surname"), record_number, "year"
    )


def _get_specimen_events(specimens: DataFrame) -> DataFrame:
    valid_specimens = specimens.filter(
        f"{SURNAME} IS NOT NULL AND {RECORD_NUMBER} IS NOT NULL AND year IS NOT NULL"
    )
    return valid_specimens.withColumns(
        {"surname": col(SURNAME), "number": main_number(RECORD_NUMBER)}
    )


def locate_specimens(
    specimens: DataFrame,
    requests: DataFrame,
    url_prefixes: Addresses = DEFAULT_URL_PREFIXES,
) -> DataFrame:
    """Return specimens that exactly match each request's ``collector_surname``, ``record_number`` and ``year``."""
    return join_hot(
        _get_specimen_events(specimens), _get_requested_events(requests), _EVENT_KEY
    ).select(
        "request_id",
        link(url_prefixes.specimen, "gbifid").alias("link"),
        "gbifid",
        "scientificname",
        "eventdate",
        "locality",
        "recordedby",
        "recordnumber",
    )


def locate_fuzzy_matches(specimens: DataFrame, requests: DataFrame) -> DataFrame:
    """Fuzzy-match requests with no exact match: same record number, surname within one edit, and year within one.

    A single edit leaves at least one half of a surname unchanged, so the halves serve as blocking keys. Specimens
    are indexed by both halves, and each request probes the halves for every length within one of its surname's.
    """
    specimen_events = _get_specimen_events(specimens).select("gbifid", *_EVENT_KEY)
    requested_events = _get_requested_events(requests)
    request_keys = requested_events.select(_EVENT_KEY).distinct()
    exact_match_keys = (
        join_hot(specimen_events, request_keys, _EVENT_KEY)
        .select(_EVENT_KEY)
        .distinct()
    )

    def build_blocking_keys_sql(column: str) -> str:
        return f"posexplode(array(left({column}, size DIV 2), right({column}, size - size DIV 2))) AS (side, half)"

    blocking_index = (
        specimen_events.selectExpr(
            "gbifid",
            "number",
            "year AS label_year",
            "lower(trim(surname)) AS label_name",
        )
        .selectExpr("*", "length(label_name) AS size")
        .selectExpr("*", build_blocking_keys_sql("label_name"))
    )
    probes = (
        request_keys.join(exact_match_keys, _EVENT_KEY, "left_anti")
        .selectExpr(
            "*",
            "lower(trim(surname)) AS name",
            "explode(array(-1L, 0L, 1L)) AS year_difference",
        )
        .selectExpr(
            "*", "explode(sequence(length(name) - 1, length(name) + 1)) AS size"
        )
        .selectExpr(
            "*",
            "try_add(year, year_difference) AS label_year",
            build_blocking_keys_sql("name"),
        )
    )
    is_first_matching_half = (
        "side = 0 OR left(name, size DIV 2) <> left(label_name, size DIV 2)"
    )
    fuzzy_matches = (
        join_hot(
            blocking_index, probes, ["number", "label_year", "size", "side", "half"]
        )
        .filter(is_first_matching_half)
        .selectExpr(
            *_EVENT_KEY,
            "gbifid",
            "bigint(levenshtein(name, label_name)) AS name_distance",
            "year_difference",
        )
        .filter("name_distance <= 1")
    )
    return join_hot(requested_events, fuzzy_matches, _EVENT_KEY).drop(*_EVENT_KEY)


def find_trips_in_years(
    trips: DataFrame, years: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Return the trips active in each distinct ``year``. Start and end years are inclusive."""
    active_trips = range_join(
        trips, years.select("year").distinct(), "year_min", "year_max", "year"
    )
    return active_trips.select(
        "year",
        link(url_prefixes.trip, TRIP_ID).alias("link"),
        TRIP_ID,
        SURNAME,
        "year_min",
        "year_max",
    )


def find_collectors_in_years(
    attributed_trips: DataFrame, years: DataFrame
) -> DataFrame:
    """Count active trips and their records by surname and person for each distinct ``year``."""
    intervals = attributed_trips.select(
        SURNAME, "profile_object", "year_min", "year_max", "num_records"
    )
    active_trips = range_join(
        intervals, years.select("year").distinct(), "year_min", "year_max", "year"
    )
    return active_trips.groupBy("year", SURNAME, "profile_object").agg(
        expr("count(*) AS trips"), expr("coalesce(sum(num_records), 0) AS records")
    )


def find_trip_specimens(specimens: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the specimens for each requested ``cluster_id``, including the noise cluster if requested."""
    requested_ids = repair_ids(requests.selectExpr(f"cluster_id AS {TRIP_ID}"))
    request_counts = requested_ids.groupBy(TRIP_ID).agg(
        expr("count(*) AS times_requested")
    )
    specimen_details = specimens.select(
        TRIP_ID,
        "gbifid",
        "scientificname",
        "recordedby",
        "recordnumber",
        "eventdate",
        "locality",
    )
    return join_hot(specimen_details, request_counts, TRIP_ID)


def describe_specimens(
    specimens: DataFrame, url_prefixes: Addresses = DEFAULT_URL_PREFIXES
) -> DataFrame:
    """Return specimen details with the record URL and, for clustered specimens, the trip URL."""
    in_trip = expr(f"({TRIP_ID} > {NOISE_CLUSTER_ID}) IS TRUE")
    return specimens.select(
        "gbifid",
        url(url_prefixes.specimen, "gbifid").alias("url"),
        "scientificname",
        "recordedby",
        "eventdate",
        "locality",
        "countrycode",
        "basisofrecord",
        "institutionid",
        "datasetkey",
        LATITUDE,
        LONGITUDE,
        TRIP_ID,
        in_trip.alias("in_trip"),
        when(in_trip, url(url_prefixes.trip, TRIP_ID)).alias("trip_url"),
    )
