"""Approximate distinct counts and quantiles using mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    zeroifnull,
)

from vasculum.columns import SURNAME
from vasculum.functions.numbers import decade
from vasculum.operators.cleaning import valid_trip_id

DIVERSITY_MEASURES = {
    "surnames": SURNAME,
    "taxa": "scientificname",
    "localities": "locality",
    "trips": "trip",
}
TRIP_MEASURES = ("num_records", "duration_days", "hascoordinate_pct")

# 2^14 registers give a standard error of 0.8 percent in at most 16 KiB per sketch.
_LOG_REGISTERS = 14
# A quantile's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 2000


def build_dataset_sketches(specimens: DataFrame) -> DataFrame:
    """Compute the specimen count and a HyperLogLog sketch of each measure per dataset key, including null."""
    # Hash values first because HLL sketches ignore empty strings.
    sketches = [
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {_LOG_REGISTERS}) AS {measure}"
        for measure, column in DIVERSITY_MEASURES.items()
    ]
    grouped = specimens.withColumn("trip", valid_trip_id()).groupBy("datasetkey")
    return grouped.agg(expr("count(*) AS specimens"), *map(expr, sketches))


def estimate_combined_diversity(sketches: DataFrame) -> DataFrame:
    """Merge the dataset sketches into a single row of approximate distinct counts."""
    estimates = (
        _estimate_cardinality(hll_union_agg(measure)).alias(measure)
        for measure in DIVERSITY_MEASURES
    )
    return sketches.agg(expr("coalesce(sum(specimens), 0) AS specimens"), *estimates)


def build_diversity_report(sketches: DataFrame) -> DataFrame:
    """Report approximate distinct counts per dataset, plus a row at level ``total`` covering all specimens."""
    estimates = (
        _estimate_cardinality(col(measure)).alias(measure)
        for measure in DIVERSITY_MEASURES
    )
    per_dataset = sketches.filter("datasetkey IS NOT NULL").select(
        lit("dataset").alias("level"), "datasetkey", "specimens", *estimates
    )
    return per_dataset.union(
        estimate_combined_diversity(sketches).selectExpr("'total'", "NULL", "*")
    )


def _estimate_cardinality(sketch: Column) -> Column:
    return zeroifnull(hll_sketch_estimate(sketch))


def compute_trip_quantiles(trips: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of trip size, duration and coordinate coverage per decade."""
    measures = trips.select(
        decade("year_min").alias("decade"),
        *(col(measure).cast("double") for measure in TRIP_MEASURES),
    )
    quantiles = (
        measures.unpivot("decade", None, "measure", "value")
        .dropna(subset="value")
        .groupBy("decade", "measure")
        .agg(
            expr("count(*) AS trips"),
            percentile_approx("value", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    return quantiles.selectExpr(
        "decade",
        "measure",
        "trips",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )
