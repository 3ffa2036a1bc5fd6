"""ID normalization, row filtering, key validation and deduplication."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct

from vasculum.columns import NOISE_CLUSTER_ID, TRIP_ID, quoted
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.numbers import whole_number
from vasculum.scaling.joins import join_hot


def repair_ids(df: DataFrame, column: str = TRIP_ID) -> DataFrame:
    """Parse IDs such as ``191.0`` as integers. Invalid IDs become null; no rows are dropped."""
    if (column, "bigint") in df.dtypes:
        return df
    return df.withColumn(column, prevent_inlining(whole_number(column)))


def valid_trip_id(column: str = TRIP_ID) -> Column:
    """Return the trip ID, or null for the noise cluster. Expects IDs normalized by ``repair_ids``."""
    return expr(f"nullif({quoted(column)}, {NOISE_CLUSTER_ID})")


def filter_clustered_rows(df: DataFrame, column: str = TRIP_ID) -> DataFrame:
    """Keep rows whose normalized trip ID is neither null nor the noise cluster ID."""
    return df.filter(f"{quoted(column)} <> {NOISE_CLUSTER_ID}")


def filter_by_values(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Keep rows where ``column`` is in ``values``, or all rows if ``values`` is ``None``."""
    return df if values is None else df.filter(col(column).isin(list(values)))


def with_key_status(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``key_status``: ``missing`` if any key column is null, ``repeated`` for duplicate keys, else ``ok``."""
    df = df.drop("key_status")
    has_null_key = " OR ".join(f"{quoted(name)} IS NULL" for name in key_columns)
    duplicate_flags = (
        df.filter(f"NOT ({has_null_key})")
        .groupBy(*key_columns)
        .agg(expr("count(*) > 1 AS _repeated"))
    )
    return join_hot(
        df, duplicate_flags.filter("_repeated"), key_columns, "left"
    ).selectExpr(
        *map(quoted, df.columns),
        f"CASE WHEN {has_null_key} THEN 'missing' WHEN _repeated THEN 'repeated' ELSE 'ok' END AS key_status",
    )


def filter_unique_keys(df: DataFrame, key_column: str) -> DataFrame:
    """Keep rows whose key is non-null and occurs exactly once."""
    value_aggs = [
        f"first({quoted(name)}) AS {quoted(name)}"
        for name in df.columns
        if name != key_column
    ]
    grouped = (
        df.dropna(subset=key_column)
        .groupBy(key_column)
        .agg(*map(expr, ["count(*) AS _rows", *value_aggs]))
    )
    return grouped.filter("_rows = 1").selectExpr(*map(quoted, df.columns))


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        max_by(struct(value_columns), struct(*version_columns)).alias("_latest")
    )
    return latest.select(*key_columns, "_latest.*").select(df.columns)
