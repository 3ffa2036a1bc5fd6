"""Disambiguate collectors who share a surname.

Each feature votes for one person, weighted by how often that feature was correct in the training data.
This avoids scoring each specimen against everyone with its surname, which can be a large candidate set.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    shiftright,
    sort_array,
)

from vasculum.columns import DAY_OFFSET, RECORD_NUMBER, SURNAME, TRIP_ID
from vasculum.functions.numbers import parse_record_number
from vasculum.functions.text import tokens
from vasculum.models.holdout import is_held_out
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import with_nearest
from vasculum.sources.scratch import materialize

# Odds that a same-day training row identifies the correct person, and the gap in days that halves those odds.
_SAME_DAY_ODDS = 50
_ODDS_HALVING_DAYS = 30


def _collector_features() -> Column:
    """Build an array of string features for a specimen's collector. A feature is null if any of its inputs is null."""
    normalized_name = array_join(sort_array(tokens("first_collector")), " ")
    return array(
        lit("surname"),
        concat(lit("signature "), normalized_name),
        expr("'country ' || countrycode"),
        expr("'season ' || year || ' ' || countrycode"),
        concat(
            expr("'series ' || year || ' '"),
            shiftright(parse_record_number(RECORD_NUMBER), 7),
        ),
    )


def predict_people(attributed_specimens: DataFrame) -> DataFrame:
    """Predict the collector of unattributed and held-out specimens whose surname is shared by several people.

    ``confidence`` is the top candidate's smoothed share of the votes. Held-out rows also get ``is_correct``.
    """
    with_first_collector = attributed_specimens.withColumn(
        "first_collector", regexp_extract("recordedby", "^[^;|&]*", 0)
    )
    features_df = materialize(
        with_first_collector.filter(f"{SURNAME} IS NOT NULL").select(
            "gbifid",
            "profile_id",
            (col("profile_id").isNotNull() & is_held_out(TRIP_ID)).alias("is_test"),
            lower(SURNAME).alias("surname"),
            col(DAY_OFFSET).alias("day"),
            _collector_features().alias("clues"),
        )
    )
    is_training = expr("profile_id IS NOT NULL AND NOT is_test")
    candidate_counts = (
        features_df.filter(is_training)
        .groupBy("surname")
        .agg(expr("count(DISTINCT profile_id) AS candidates"))
    )
    ambiguous_df = materialize(
        join_hot(features_df, candidate_counts.filter("candidates > 1"), "surname")
    )
    train_df = ambiguous_df.filter(is_training)
    inference_df = ambiguous_df.filter(~is_training)

    votes = _vote_by_features(train_df, inference_df).union(
        _vote_by_nearest_date(train_df, inference_df)
    )
    predictions = (
        votes.groupBy("gbifid", "person")
        .agg(expr("sum(CAST(odds AS DECIMAL(24, 4))) AS odds"))
        .groupBy("gbifid")
        .agg(
            expr("max(struct(odds, person)).person AS predicted_profile"),
            expr("double(max(odds)) / (sum(odds) + 1) AS confidence"),
        )
    )
    return inference_df.join(predictions, "gbifid").selectExpr(
        "gbifid",
        "is_test",
        "candidates",
        "predicted_profile",
        "confidence",
        "predicted_profile = profile_id AS is_correct",
    )


def _vote_by_features(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Vote for each feature's most frequent person in the training data, weighted by the observed odds."""

    def explode_features(df: DataFrame) -> DataFrame:
        return df.withColumn("clue", explode("clues")).filter("clue IS NOT NULL")

    top_candidates = (
        explode_features(train_df)
        .groupBy("surname", "clue", "profile_id")
        .count()
        .groupBy("surname", "clue")
        .agg(
            expr("max(struct(count, profile_id)).profile_id AS person"),
            expr("max(count) / (sum(count) - max(count) + 1) AS odds"),
        )
    )
    return join_hot(
        explode_features(inference_df), top_candidates, ["surname", "clue"]
    ).select("gbifid", "person", "odds")


def _vote_by_nearest_date(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Vote for the person on the training row nearest in date, with odds that decay as the gap grows."""
    daily_collectors = (
        train_df.filter("day IS NOT NULL")
        .groupBy("surname", "day")
        .agg(
            expr("min(gbifid) AS gbifid"), expr("min_by(profile_id, gbifid) AS person")
        )
    )
    dated_specimens = inference_df.filter("day IS NOT NULL").select(
        "gbifid", "surname", "day"
    )
    odds_sql = f"{_SAME_DAY_ODDS} / (1 + abs(double(day) - nearest.day) / {_ODDS_HALVING_DAYS}) AS odds"
    with_neighbours = with_nearest(
        dated_specimens, daily_collectors, "surname", "day", "gbifid"
    )
    return with_neighbours.filter("nearest IS NOT NULL").selectExpr(
        "gbifid", "nearest.person", odds_sql
    )
