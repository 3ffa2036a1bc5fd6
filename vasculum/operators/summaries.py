"""Aggregate specimen records into trip summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from vasculum.columns import (
    DAY_OFFSET,
    MIN_DAY_OFFSET,
    MAX_DAY_OFFSET,
    SURNAME,
    TRIP_ID,
)
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.sources.schemas import SCHEMAS

DESCRIPTION_COLUMNS = (
    "habitat",
    "itinerary",
    "collecting_areas",
    "placenames",
    "regional_units",
)

_COUNTED_COLUMNS = (
    "recordedby",
    "recordnumber",
    "eventdate",
    "countrycode",
    DAY_OFFSET,
)


def summarise_trips(specimens: DataFrame, source_summaries: DataFrame) -> DataFrame:
    """Summarise each valid trip. Descriptions cannot be derived from specimens and come from ``source_summaries``."""
    clustered = filter_clustered_rows(specimens)
    stats = clustered.groupBy(TRIP_ID).agg(
        expr("count(*) AS num_records"),
        expr("count_if(hascoordinate) AS hascoordinate_count"),
        *(
            expr(f"count(DISTINCT {name}) AS {name}_unique")
            for name in _COUNTED_COLUMNS
        ),
        *(
            expr(f"{agg}({name}) AS {name}_{agg}")
            for name in (DAY_OFFSET, "year")
            for agg in ("min", "max")
        ),
    )
    surname_counts = clustered.dropna(subset=SURNAME).groupBy(TRIP_ID, SURNAME).count()
    top_surnames = surname_counts.groupBy(TRIP_ID).agg(
        expr(f"min(struct(-count, {SURNAME})).{SURNAME} AS {SURNAME}")
    )
    return (
        stats.join(top_surnames, TRIP_ID, "left")
        .join(source_summaries.select(TRIP_ID, *DESCRIPTION_COLUMNS), TRIP_ID, "left")
        .selectExpr(
            "*",
            f"try_add(try_subtract({MAX_DAY_OFFSET}, {MIN_DAY_OFFSET}), 1) AS duration_days",
            "100 * hascoordinate_count / num_records AS hascoordinate_pct",
            f"100 * {DAY_OFFSET}_unique / duration_days AS days_active_pct",
        )
        .select(*SCHEMAS["trip_summaries"].types)
    )
