"""Jobs that compute approximate statistics and model predictions.

The models log evaluation metrics on held-out rows. Logged medians come from a sketch, so they are approximate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, percentile_approx

from vasculum.models.coordinates import predict_points
from vasculum.models.dates import predict_days
from vasculum.models.namesakes import predict_people
from vasculum.models.themes import cluster_habitat_themes
from vasculum.operators import sketches
from vasculum.plans.collection import Collection, Source
from vasculum.reporting import MetricsCollector
from vasculum.sources.stored import store


def approx_dataset_diversity(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct counts of collectors, taxa, localities and trips per dataset and overall.

    ``sketches.estimate_combined_diversity`` can later merge the stored sketches for any subset of datasets.
    """
    return sketches.build_diversity_report(
        store(
            sketches.build_dataset_sketches(Collection.of(spark, source).specimens),
            output,
        )
    )


def approx_trip_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of trip size, duration and coordinate coverage per decade."""
    return sketches.compute_trip_quantiles(Collection.of(spark, source).trips)


def estimate_missing_dates(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Fit collection dates against each collector's record numbers, and predict dates for undated specimens."""
    predictions = predict_days(Collection.of(spark, source).specimens)
    median_error = percentile_approx("error_days", 0.5)
    return _write_predictions(
        "estimate_missing_dates",
        predictions,
        output,
        "error_days",
        median_error_days=median_error,
    )


def georeference_from_text(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Predict missing coordinates from locality text, using a model trained on georeferenced specimens."""
    predictions = predict_points(Collection.of(spark, source).specimens)
    median_error = percentile_approx("error_km", 0.5)
    return _write_predictions(
        "georeference_from_text",
        predictions,
        output,
        "error_km",
        median_error_km=median_error,
    )


def resolve_namesakes(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Train a model to disambiguate people who share a surname, and predict collectors for unattributed specimens."""
    predictions = predict_people(Collection.of(spark, source).attributed_specimens)
    accuracy = expr("avg(int(is_correct))")
    return _write_predictions(
        "resolve_namesakes", predictions, output, "is_correct", accuracy=accuracy
    )


def trip_habitat_themes(
    spark: SparkSession, source: Source, *, themes: int = 8
) -> DataFrame:
    """Cluster trips into themes using trip and specimen habitat descriptions, for browsing similar trips."""
    collection = Collection.of(spark, source)
    return cluster_habitat_themes(collection.specimens, collection.trips, themes)


def _write_predictions(
    job_name: str,
    predictions: DataFrame,
    output: str | None,
    score_column: str,
    **aggregations: Column
) -> DataFrame:
    """Write predictions without ``score_column``, which is only set on test rows, and log the evaluation metrics."""
    metrics = MetricsCollector()
    stored = store(
        metrics.measure(
            predictions, test_rows=count(score_column), **aggregations
        ).drop(score_column),
        output,
    )
    metrics.report(job_name)
    return stored
