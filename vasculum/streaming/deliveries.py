"""Streaming ingestion of specimen deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from vasculum.columns import IS_DELETED, MATCH_KEY
from vasculum.operators.cleaning import valid_trip_id
from vasculum.operators.deliveries import (
    LINE_VERSION,
    filter_accepted_lines,
    parse_lines,
    filter_rejected_lines,
)
from vasculum.operators.keys import composite_key, event_keys
from vasculum.plans.collection import Collection, Source
from vasculum.plans.merged import MergedTable
from vasculum.sources.stored import StoredTable, resolve_output_folder
from vasculum.streaming.running import AVAILABLE_NOW, Pace, run_stream, held


def stream_occurrence_deliveries(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest deliveries as they arrive and upsert their collecting-event keys.

    The most recently exported line for each specimen wins. If it no longer yields a key, a tombstone is stored
    so that a late-arriving older line cannot restore the key. Malformed lines are written to ``quarantine``.
    """
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    keys_table = MergedTable(spark, f"{folder}/event_keys", ["gbifid"], LINE_VERSION)
    quarantine_table = StoredTable(spark, f"{folder}/quarantine")
    if not keys_table.exists:
        keys_table.begin(
            event_keys(collection.specimens).withColumn("line_id", expr("bigint(NULL)"))
        )

    def process_batch(lines_df: DataFrame, stamp: str) -> None:
        match_key = when(valid_trip_id().isNotNull(), composite_key())
        with held(parse_lines(lines_df)) as parsed_df:
            edits_df = filter_accepted_lines(parsed_df).select(
                "gbifid", match_key.alias(MATCH_KEY), *LINE_VERSION
            )
            keys_table.merge(edits_df.withColumn(IS_DELETED, isnull(MATCH_KEY)))
            quarantine_table.append(filter_rejected_lines(parsed_df), stamp=stamp)

    run_stream(
        collection.inputs.feed("occurrence_lines", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    return keys_table.read().select("gbifid", MATCH_KEY, "line_id")
