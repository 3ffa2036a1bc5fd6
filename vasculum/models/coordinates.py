"""Geocode specimens from their locality text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    expr,
    percentile_approx,
    when,
    xxhash64,
)

from vasculum.columns import LATITUDE, LONGITUDE, TRIP_ID
from vasculum.functions.geometry import distance_km, has_usable_coordinates
from vasculum.functions.text import tokens
from vasculum.models.holdout import is_held_out
from vasculum.scaling.joins import join_hot

# Sentinel token added to every locality so that the gazetteer has each country's centre as a fallback.
_WHOLE_COUNTRY = ""
# Uncertainty, in degrees, for a word observed only once. It shrinks as the observation count grows.
_PRIOR_UNCERTAINTY_DEGREES = 0.2
_PERCENTILE_ACCURACY = 200


def _explode_locality_words(df: DataFrame) -> DataFrame:
    words = array_append(array_distinct(tokens("locality")), _WHOLE_COUNTRY)
    # Drop numbers and compass directions, which describe an offset rather than a place.
    return df.withColumn("word", explode(words)).filter(
        r"word NOT RLIKE '^([0-9]+|[nesw]{1,3})$'"
    )


def learn_gazetteer(train_df: DataFrame) -> DataFrame:
    """Estimate the coordinates and uncertainty (``vagueness``, in degrees) of each locality word per country.

    Medians and interquartile ranges are robust to outliers such as flipped signs and country centroids.
    """
    quartiles = [
        percentile_approx(column, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY).alias(name)
        for name, column in (("y", LATITUDE), ("x", LONGITUDE))
    ]
    word_stats = (
        _explode_locality_words(train_df)
        .groupBy("countrycode", "word")
        .agg(expr("count(*) AS sightings"), *quartiles)
    )
    return word_stats.selectExpr(
        "countrycode",
        "word",
        "y[1] AS latitude",
        "x[1] AS longitude",
        f"hypot(y[2] - y[0], x[2] - x[0]) + {_PRIOR_UNCERTAINTY_DEGREES}D / sqrt(sightings) AS vagueness",
    )


def geocode_localities(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the coordinates of each row's lowest-uncertainty locality word, or nulls if its country is unknown."""
    join_keys = ["countrycode", "wording"]
    # Key on a hash to avoid shuffling the full locality text once per word.
    hashed = df.withColumn("wording", xxhash64("locality"))
    words = _explode_locality_words(hashed.select(*join_keys, "locality").distinct())
    best_matches = (
        join_hot(words, gazetteer, ["countrycode", "word"])
        .groupBy(join_keys)
        .agg(expr("min(struct(vagueness, -length(word), latitude, longitude)) AS best"))
        .selectExpr(
            *join_keys,
            "best.latitude AS predicted_latitude",
            "best.longitude AS predicted_longitude",
        )
    )
    return join_hot(hashed, best_matches, join_keys, "left").drop("wording")


def predict_points(specimens: DataFrame) -> DataFrame:
    """Predict coordinates for ungeoreferenced and held-out specimens. Held-out rows also get ``error_km``."""
    with_locality = specimens.filter("countrycode IS NOT NULL AND locality IS NOT NULL")
    is_training = has_usable_coordinates() & ~is_held_out(TRIP_ID)
    inference_df = with_locality.filter(~is_training).select(
        "gbifid",
        has_usable_coordinates().alias("is_test"),
        "countrycode",
        "locality",
        LATITUDE,
        LONGITUDE,
    )
    geocoded = geocode_localities(
        inference_df, learn_gazetteer(with_locality.filter(is_training))
    )
    error = when(
        col("is_test"),
        distance_km(LATITUDE, LONGITUDE, "predicted_latitude", "predicted_longitude"),
    )
    return geocoded.select(
        "gbifid",
        "is_test",
        "predicted_latitude",
        "predicted_longitude",
        error.alias("error_km"),
    )
