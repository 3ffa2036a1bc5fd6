"""Skew-tolerant joins and join pre-filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    expr,
    first,
    lit,
    xxhash64,
)

from vasculum.columns import quoted
from vasculum.sources.scratch import materialize
from vasculum.sources.stored import range_partition

_MAX_FILTER_LITERALS = 100
_BITMAP_WORDS = 1 << 20


def join_hot(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with a plan that lets adaptive query execution (AQE) split a hot key across tasks.

    Spark broadcasts a side that it finds to be small. Otherwise it splits skewed shuffle partitions,
    but only if both sides come directly from a shuffle and no downstream operator relies on the join's
    partitioning. The most common join in this library, of rows to an aggregate on the same key, meets
    neither condition, so the partitioning of ``other`` and of the result is hidden from the planner.

    Outer, semi and anti joins can split only ``rows``, so ``other`` should have few rows per key.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return _mask_partitioning(
        rows.join(_mask_partitioning(other, keys), keys, how), keys
    )


def join_salted(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join that salts the hot keys of ``rows``, regardless of the session's skew settings.

    AQE measures skew in compressed bytes, and the narrow rows of a hot key compress so well that it can miss
    them. Key frequencies are therefore counted first, unless ``other`` is small enough to broadcast. Each key with
    more rows than an average partition, including null, gets one salt per partition's worth of rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if _will_be_broadcast(other):
        return join_hot(rows, other, keys, how)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*map(quoted, keys))
    key_counts = rows.groupBy(key_hash.alias("_hot")).count()
    num_salts = ceil(
        col("count") * num_partitions / key_counts.agg(F.sum("count")).scalar()
    )
    # Safe to broadcast: there are always fewer hot keys than partitions.
    hot_keys = broadcast(
        materialize(
            key_counts.select("_hot", num_salts.alias("_salts")).filter("_salts > 1")
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(hot_keys, key_hash == col("_hot"), "left").fillna(
            1, ["_salts"]
        )
        return joined.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS _salt")

    salted = with_salt(
        rows, f"pmod(xxhash64({', '.join(map(quoted, rows.columns))}), _salts)"
    )
    return join_hot(
        salted,
        with_salt(other, "explode(sequence(0, _salts - 1))"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def join_range_partitioned(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``other`` to ``rows`` and ``range_partition`` the result by the join keys, in a single shuffle.

    The join is null-safe, and unmatched rows get nulls. Rows of ``other`` that share a key must be identical.
    """
    value_cols = [name for name in other.columns if name not in keys]
    unioned = rows.withColumn("_own", lit(True)).unionByName(
        other, allowMissingColumns=True
    )
    key_window = Window.partitionBy(*keys)
    matched = {
        name: first(quoted(name), ignorenulls=True).over(key_window)
        for name in value_cols
    }
    return (
        range_partition(unioned, *keys, expected_rows=rows.count())
        .withColumns(matched)
        .filter("_own")
        .drop("_own")
    )


def prune_for_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prune stored rows before a join to the single-column ``keys_df``.

    If there are few distinct keys, they are pushed down as a literal filter so that the scan can skip most files.
    """
    values = [
        value for (value,) in keys_df.dropna().distinct().take(_MAX_FILTER_LITERALS + 1)
    ]
    return (
        rows
        if len(values) > _MAX_FILTER_LITERALS
        else rows.filter(col(keys_df.columns[0]).isin(values))
    )


def prefilter_for_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter wide rows before a join to the single-column ``keys_df``, so that few unmatched rows are shuffled.

    If there are too many keys to broadcast, a bounded bitmap of their hashes is broadcast instead. Like a Bloom
    filter, it keeps every matching row plus a few false positives, which the join then discards.
    """
    if _will_be_broadcast(keys_df):
        return rows
    key_hash = f"xxhash64(string({quoted(keys_df.columns[0])}))"
    word = expr(f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS})")
    bit_mask = expr(f"shiftleft(1L, int({key_hash} & 63))")
    bitmap = broadcast(
        keys_df.groupBy(word.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    return rows.join(
        bitmap,
        (word == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def _will_be_broadcast(rows: DataFrame) -> bool:
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _mask_partitioning(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # greatest(k, k) equals k, but the planner does not propagate partitioning through it.
    templates = {True: "greatest({0}, {0}) AS {0}", False: "{0}"}
    return rows.selectExpr(
        *(templates[name in keys].format(quoted(name)) for name in rows.columns)
    )
