"""Data quality checks for flags, keys, referential integrity and summaries."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, explode, expr, lit, row_number

from vasculum.columns import NOISE_CLUSTER_ID, TRIP_ID, quoted
from vasculum.functions.numbers import truth_value
from vasculum.operators.cleaning import filter_clustered_rows

FLAG_SUFFIX = "_eligible"
ELIGIBILITY_FLAGS = (
    "eventdate_eligible",
    "recordnumber_eligible",
    "recordedby_eligible",
)


def select_flag_columns(df: DataFrame, suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Select the columns whose names end in ``suffix`` and convert them to booleans."""
    flags = [
        col(quoted(name)) if dtype == "boolean" else truth_value(name).alias(name)
        for name, dtype in df.dtypes
        if name.endswith(suffix)
    ]
    if not flags:
        raise ValueError(f"no column name ends in {suffix!r}")
    return df.select(flags)


def count_flag_values(df: DataFrame, suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Count the true and false values of each flag, ignoring nulls."""
    values = (
        select_flag_columns(df, suffix)
        .unpivot([], None, "flag", "flag_value")
        .filter("flag_value IS NOT NULL")
    )
    return _count_rows_by(values, "flag", "flag_value")


def count_flag_combinations(df: DataFrame, suffix: str = FLAG_SUFFIX) -> DataFrame:
    """Count rows per flag combination, ranked by descending frequency. Rows with a null flag are excluded."""
    flags = select_flag_columns(df, suffix).dropna()
    names = [quoted(name) for name in flags.columns]
    return _with_row_number(_count_rows_by(flags, *names), desc("row_count"), *names)


def count_eligibility(specimens: DataFrame) -> DataFrame:
    """Count rows per combination of the three eligibility flags, including nulls, ranked by flag values."""
    return _with_row_number(
        _count_rows_by(specimens, *ELIGIBILITY_FLAGS), *ELIGIBILITY_FLAGS
    )


def count_clustering_status(specimens: DataFrame) -> DataFrame:
    """Count specimens by eligibility flags and trip clustering status."""
    status = f"""CASE WHEN NOT ({" OR ".join(ELIGIBILITY_FLAGS)}) THEN 'n/a'
                      WHEN {TRIP_ID} = {NOISE_CLUSTER_ID} THEN 'noise'
                      WHEN {TRIP_ID} >= 0 THEN 'clustered'
                      ELSE 'n/a' END AS status"""
    return _count_rows_by(specimens, *ELIGIBILITY_FLAGS, expr(status))


def count_facets(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Count rows per value of each facet column, including nulls, in a single scan."""
    as_strings = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in facets)
    )
    counts = _count_rows_by(
        as_strings.unpivot([], None, "facet", "facet_value"), "facet", "facet_value"
    )
    return counts.selectExpr(
        "facet", "facet_value", "facet_value IS NULL AS is_missing", "row_count"
    )


def audit_keys(keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of null and duplicate counts per key. ``keys`` maps names to single-column DataFrames."""
    values = reduce(
        DataFrame.union,
        (
            df.toDF("value").select(
                lit(name).alias("key_name"), expr("string(value) AS value")
            )
            for name, df in keys.items()
        ),
    )
    # Add zero-count rows so that keys with an empty DataFrame are still reported.
    zero_counts = values.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(keys))), lit(None), lit(0)
    )
    is_duplicate = "value IS NOT NULL AND row_count > 1"
    return (
        _count_rows_by(values, "key_name", "value")
        .union(zero_counts)
        .groupBy("key_name")
        .agg(
            expr("sum(row_count) AS total_rows"),
            expr("sum(IF(value IS NULL, row_count, 0)) AS null_rows"),
            expr("count(value) AS distinct_keys"),
            expr(f"count_if({is_duplicate}) AS repeated_keys"),
            expr(f"sum(IF({is_duplicate}, row_count, 0)) AS repeated_rows"),
        )
    )


def find_dangling_references(
    children: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null foreign key values that have no matching parent, with their row counts."""
    key_counts = _count_rows_by(
        children.selectExpr(f"{quoted(foreign_key)} AS value").dropna(), "value"
    )
    missing = key_counts.join(
        parents.selectExpr(f"{quoted(parent_key)} AS value"), "value", "left_anti"
    )
    return missing.selectExpr("string(value) AS missing_key", "row_count")


def detect_summary_drift(specimens: DataFrame, summaries: DataFrame) -> DataFrame:
    """Find trips whose source summary is missing, duplicated or inconsistent with their specimens."""
    actual = (
        filter_clustered_rows(specimens)
        .groupBy(TRIP_ID)
        .agg(
            expr("count(*) AS actual_records"),
            expr("min(year) AS actual_year_min"),
            expr("max(year) AS actual_year_max"),
        )
    )
    stated = (
        filter_clustered_rows(summaries)
        .groupBy(TRIP_ID)
        .agg(
            expr("count(*) AS summaries"),
            expr("IF(count(*) = 1, min(num_records), NULL) AS stated_records"),
            expr("IF(count(*) = 1, min(year_min), NULL) AS stated_year_min"),
            expr("IF(count(*) = 1, min(year_max), NULL) AS stated_year_max"),
        )
    )
    comparison = actual.join(stated, TRIP_ID, "full").selectExpr(
        TRIP_ID,
        """CASE WHEN summaries IS NULL THEN 'no_summary'
                WHEN summaries > 1 THEN 'repeated_summary'
                WHEN actual_records IS NULL THEN 'no_specimens'
                WHEN stated_records IS DISTINCT FROM actual_records THEN 'count_differs'
                WHEN stated_year_min IS DISTINCT FROM actual_year_min
                  OR stated_year_max IS DISTINCT FROM actual_year_max THEN 'years_differ'
           END AS finding""",
        "stated_records",
        "coalesce(actual_records, 0) AS actual_records",
        "stated_year_min",
        "actual_year_min",
        "stated_year_max",
        "actual_year_max",
    )
    return comparison.filter("finding IS NOT NULL")


def _count_rows_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(expr("count(*) AS row_count"))


def _with_row_number(combinations: DataFrame, *order_by: Column | str) -> DataFrame:
    # An unpartitioned window is safe here: n flags have at most 3^n combinations.
    return combinations.withColumn(
        "position", row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )
