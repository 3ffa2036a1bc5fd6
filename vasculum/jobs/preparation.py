"""Jobs that ingest and clean raw input files before linking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from vasculum.columns import TRIP_ID
from vasculum.operators import deliveries
from vasculum.operators.cleaning import repair_ids, with_key_status
from vasculum.plans.collection import Collection, Source
from vasculum.plans.concurrency import run_concurrently
from vasculum.reporting import MetricsCollector, log
from vasculum.sources.formats import TSV
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import resolve_output_folder, store


def repair_occurrence_ids(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    id_column: str = TRIP_ID,
) -> DataFrame:
    """Convert float-formatted trip IDs in the occurrences input to integers, preserving all rows and columns."""
    occurrences = Collection.of(spark, source).inputs.read(
        "occurrences", required=[id_column]
    )
    return store(repair_ids(occurrences, id_column), output, TSV)


def repair_trip_ids(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    id_column: str = TRIP_ID,
) -> DataFrame:
    """Repair trip summary IDs and flag primary key violations (null or duplicate IDs)."""
    summaries = Collection.of(spark, source).inputs.read(
        "trip_summaries", required=[id_column]
    )
    metrics = MetricsCollector()
    flagged_summaries = metrics.measure(
        with_key_status(repair_ids(summaries, id_column), [id_column]),
        missing=expr("count_if(key_status = 'missing')"),
        repeated=expr("count_if(key_status = 'repeated')"),
    )
    stored_summaries = store(flagged_summaries, output, TSV)
    if null_id_count := metrics.report("repair_trip_ids")["missing"]:
        log.warning(
            "%s is null in %d trip summaries, which therefore have no key",
            id_column,
            null_id_count,
        )
    return stored_summaries


def ingest_occurrence_lines(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Parse raw input lines into typed rows, writing valid rows to ``accepted`` and rejects to ``quarantine``."""
    output_folder = resolve_output_folder(spark, output)
    parsed_lines = materialize(
        deliveries.parse_lines(
            Collection.of(spark, source).inputs.read("occurrence_lines")
        )
    )
    run_concurrently(
        spark,
        lambda: store(
            deliveries.filter_accepted_lines(parsed_lines), f"{output_folder}/accepted"
        ),
        lambda: store(
            deliveries.filter_rejected_lines(parsed_lines),
            f"{output_folder}/quarantine",
        ),
    )
    return parsed_lines.select("line_id", "status", *deliveries.FIELDS)
