"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from functools import cached_property
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_or, broadcast, expr, transform

from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_ROWS = 1 << 20


class BroadcastValue:
    """A broadcast ``value`` of bounded size, pickled with its class because executors may lack this package."""

    def __init__(self, spark: SparkSession, value: object) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._pickled.value)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory and delete its upstream shuffle files.

    Otherwise those files remain until the next garbage collection, and a multi-step job would need disk space for
    all of its shuffles at once.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the distinct ``ids``, without shuffling most non-matching rows.

    Up to about a million ids are broadcast directly. Above that, a broadcast bitmap of about a million 64-bit words
    prefilters rows by hash during the scan, and an exact join removes false positives. The result is the same.
    """
    if ids.count() <= _BROADCAST_ROWS:
        return docs.join(broadcast(ids), "doc_id", "left_semi")
    return join_hot(
        _filter_by_bitmap(docs, ids, "left_semi"), ids, "doc_id", "left_semi"
    )


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose non-null ``doc_id`` is not in ``ids``. Rows that miss the bitmap are not shuffled."""
    docs = docs.filter("doc_id IS NOT NULL")
    if ids.count() <= _BROADCAST_ROWS:
        return docs.join(broadcast(ids), "doc_id", "left_anti")
    false_positives = join_hot(
        _filter_by_bitmap(docs, ids, "left_semi"), ids, "doc_id", "left_anti"
    )
    return false_positives.unionByName(_filter_by_bitmap(docs, ids, "left_anti"))


def _filter_by_bitmap(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    word_idx = expr(f"pmod(shiftright(xxhash64(bigint(doc_id)), 6), {_BROADCAST_ROWS})")
    bit_mask = expr("shiftleft(1L, int(xxhash64(bigint(doc_id)) & 63))")
    bitmap = (
        ids.groupBy(word_idx)
        .agg(bit_or(bit_mask))
        .toDF(make_temp_column_name("word"), make_temp_column_name("bits"))
    )
    return docs.join(
        broadcast(bitmap),
        (word_idx == bitmap[0]) & (bit_mask.bitwiseAND(bitmap[1]) != 0),
        how,
    )


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid4().int % 10**12}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once however often ``func`` references it, and not at all in a branch that is not taken."""
    return transform(array(value), func)[0]
