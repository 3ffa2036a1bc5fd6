"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vasculum.sources.inputs import StreamSource
from vasculum.sources.scratch import working_tables


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. With an ``interval`` such as "1 minute", the query runs until stopped."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    source: StreamSource,
    process_batch: Callable[[DataFrame, str], None],
    folder: str,
    trigger: Pace,
) -> None:
    """Call ``process_batch`` on each micro-batch of ``source``, storing the checkpoint under ``folder``.

    The callback also receives an idempotency key (``stamp``) that stays the same when a batch is retried after a
    restart. A batch's intermediate tables are deleted when it ends, so anything shared across batches must be
    prepared before the stream starts.
    """

    def handle_batch(raw_df: DataFrame, batch_id: int) -> None:
        with working_tables(), held(source.rows(raw_df)) as batch_df:
            process_batch(batch_df, f"batch {batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = source.arrivals.writeStream.foreachBatch(handle_batch).trigger(
        **trigger_options
    )
    query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Its lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
