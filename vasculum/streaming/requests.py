"""Streaming job for user reconciliation requests."""

from pyspark.sql import DataFrame, SparkSession

from vasculum.operators.reconcile import KeyIndex, find_best_candidates
from vasculum.plans.collection import Collection, Source
from vasculum.sources.schemas import SCHEMAS
from vasculum.sources.stored import StoredTable, resolve_output_folder
from vasculum.streaming.running import AVAILABLE_NOW, Pace, run_stream, create_empty_df


def stream_reconcile_requests(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Find the best candidate for each incoming reconciliation request and write the response exactly once."""
    collection = Collection.of(spark, source)
    folder = resolve_output_folder(spark, output)
    index = KeyIndex(collection.event_keys)
    responses_table = StoredTable(spark, f"{folder}/answers")

    def process_batch(requests_df: DataFrame, stamp: str) -> None:
        responses_table.append(
            find_best_candidates(index, requests_df.filter("service = 'reconcile'")),
            stamp=stamp,
        )

    run_stream(
        collection.inputs.feed("lookup_requests", pace.files_per_batch),
        process_batch,
        folder,
        pace,
    )
    if responses_table.current() is None:
        return find_best_candidates(
            index, create_empty_df(spark, SCHEMAS["lookup_requests"].ddl)
        )
    return responses_table.read()
