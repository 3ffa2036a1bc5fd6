"""Composite keys for matching external records to specimens and trips."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, min_by, when

from vasculum.columns import MATCH_KEY, RECORD_NUMBER, SURNAME, TRIP_ID, quoted
from vasculum.functions.numbers import main_number
from vasculum.operators.cleaning import filter_clustered_rows, valid_trip_id
from vasculum.scaling.joins import join_hot

EVENT_FIELDS = (SURNAME, RECORD_NUMBER, "year")
COLLECTOR_DAY_FIELDS = (SURNAME, "eventdate")


@dataclass(frozen=True)
class KeyLayout:
    """Definition of a composite key: its fields, separator, and the ID and key columns of its lookup table."""

    fields: Sequence[str]
    separator: str = " "
    target: str = "gbifid"
    key_column: str = MATCH_KEY


LAYOUTS = {
    "rb_rn_yr": KeyLayout(EVENT_FIELDS),
    "rb_rn": KeyLayout((SURNAME, RECORD_NUMBER)),
    "rb_day": KeyLayout(COLLECTOR_DAY_FIELDS, target=TRIP_ID),
}


def composite_key(fields: Sequence[str] = EVENT_FIELDS, separator: str = " ") -> Column:
    """Concatenate fields into a key like ``Arn 12 1964``, or null if any is null. Preserves case and whitespace."""
    parts = [
        main_number(name) if name == RECORD_NUMBER else col(quoted(name)).cast("string")
        for name in fields
    ]
    return when(_all_not_null(fields), concat_ws(separator, *parts))


def _all_not_null(fields: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in fields))


def build_key_table(
    specimens: DataFrame,
    fields: Sequence[str],
    target_columns: Sequence[str],
    separator: str = " ",
    key_column: str = MATCH_KEY,
    trip_column: str = TRIP_ID,
) -> DataFrame:
    """Return ``target_columns`` and the composite key for each clustered specimen with no null key fields."""
    valid_specimens = filter_clustered_rows(specimens, trip_column).filter(
        _all_not_null(fields)
    )
    return valid_specimens.select(
        *target_columns, composite_key(fields, separator).alias(key_column)
    )


def event_keys(specimens: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Build a lookup table from (surname, record number, year) keys to specimen IDs."""
    return build_key_table(specimens, EVENT_FIELDS, [*extra_columns, "gbifid"])


def collector_day_keys(specimens: DataFrame, deduplicate: bool = False) -> DataFrame:
    """Map (surname, date) keys to trip IDs. With ``deduplicate``, keep only each key's lowest-ID specimen."""
    keys = build_key_table(specimens, COLLECTOR_DAY_FIELDS, [TRIP_ID, "gbifid"])
    return (get_first_target_per_key(keys, TRIP_ID) if deduplicate else keys).select(
        TRIP_ID, MATCH_KEY
    )


def get_first_target_per_key(keys: DataFrame, target_column: str) -> DataFrame:
    """Return one row per key, taking ``target_column`` from the specimen with the lowest ID."""
    return keys.groupBy(MATCH_KEY).agg(
        min_by(target_column, "gbifid").alias(target_column)
    )


def get_first_specimen_per_key(keys: DataFrame) -> DataFrame:
    """Return the lowest specimen ID and the specimen count for each key."""
    return keys.groupBy(MATCH_KEY).agg(
        expr("min(gbifid) AS gbifid"), expr("count(*) AS specimens")
    )


def describe_keys(specimens: DataFrame, layout: KeyLayout) -> DataFrame:
    """Count clustered ``specimens`` and their ``trips`` per ``key``, including the null key.

    ``target`` comes from the specimen with the lowest ID, and ``in_first_trip`` counts the key's specimens in its trip.
    """
    key = composite_key(layout.fields, layout.separator).alias("key")
    keyed_specimens = filter_clustered_rows(specimens).select(
        key, TRIP_ID, "gbifid", col(quoted(layout.target)).alias("target")
    )
    stats_by_trip = keyed_specimens.groupBy("key", TRIP_ID).agg(
        expr("count(*) AS specimens"),
        expr("min(gbifid) AS gbifid"),
        expr("min_by(target, gbifid) AS target"),
    )
    return stats_by_trip.groupBy("key").agg(
        expr("sum(specimens) AS specimens"),
        expr("count(*) AS trips"),
        expr("min_by(target, gbifid) AS target"),
        expr("min_by(specimens, gbifid) AS in_first_trip"),
    )


def compute_layout_metrics(key_stats: DataFrame) -> DataFrame:
    """Aggregate ``describe_keys`` output into one row of key coverage, collision and trip mismatch metrics."""
    has_key = "key IS NOT NULL"
    return key_stats.selectExpr(
        f"coalesce(sum(specimens) FILTER (WHERE {has_key}), 0) AS keyed_specimens",
        f"coalesce(sum(specimens) FILTER (WHERE NOT {has_key}), 0) AS unkeyed_specimens",
        "count(key) AS distinct_keys",
        f"count_if({has_key} AND specimens > 1) AS shared_keys",
        f"count_if({has_key} AND trips > 1) AS ambiguous_keys",
        f"coalesce(sum(specimens - in_first_trip) FILTER (WHERE {has_key}), 0) AS misdirected_specimens",
    )


def match_unclustered_to_trips(specimens: DataFrame) -> DataFrame:
    """Match each unclustered specimen to the trip with the most specimens sharing its collector and date."""
    candidate_counts = (
        collector_day_keys(specimens)
        .groupBy(MATCH_KEY, TRIP_ID)
        .agg(expr("count(*) AS specimens"))
    )
    best_matches = candidate_counts.groupBy(MATCH_KEY).agg(
        expr(f"min_by({TRIP_ID}, struct(-specimens, {TRIP_ID})) AS suggested_trip_id"),
        expr("max(specimens) AS supporting_specimens"),
        expr("count(*) AS candidate_trips"),
    )
    unclustered = specimens.filter(
        valid_trip_id().isNull() & _all_not_null(COLLECTOR_DAY_FIELDS)
    )
    unclustered_keys = unclustered.select(
        "gbifid", composite_key(COLLECTOR_DAY_FIELDS).alias(MATCH_KEY)
    )
    return join_hot(unclustered_keys, best_matches, MATCH_KEY).drop(MATCH_KEY)
