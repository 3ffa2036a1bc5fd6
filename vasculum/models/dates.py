"""Estimate collection dates from collector record numbers, which generally increase over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from vasculum.columns import DAY_OFFSET, RECORD_NUMBER, SURNAME
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.numbers import parse_record_number
from vasculum.models.holdout import is_held_out
from vasculum.scaling.ordered import with_nearest

# Two record numbers dated at most this many days apart are treated as one fieldwork session.
MAX_SESSION_GAP_DAYS = 30


def predict_days(specimens: DataFrame) -> DataFrame:
    """Predict the collection day of undated and held-out specimens. Held-out rows also get ``error_days``.

    Each surname's dated record numbers define a piecewise curve. Days are linearly interpolated within a session.
    Between sessions, or between the series of collectors who share a surname, the nearest number's day is used.
    """
    record_number = prevent_inlining(parse_record_number(RECORD_NUMBER))
    numbered_specimens = (
        specimens.select(
            "gbifid",
            SURNAME,
            col(DAY_OFFSET).alias("day"),
            record_number.alias("number"),
        )
        .dropna(subset=[SURNAME, "number"])
        .withColumn("is_test", col("day").isNotNull() & is_held_out("number"))
    )
    reference_points = (
        numbered_specimens.filter("day IS NOT NULL AND NOT is_test")
        .groupBy(SURNAME, "number")
        .agg(expr("min(gbifid) AS gbifid"), expr("min_by(day, gbifid) AS day"))
    )
    with_neighbours = with_nearest(
        numbered_specimens.filter("day IS NULL OR is_test"),
        reference_points,
        SURNAME,
        "number",
        "gbifid",
    )
    prediction_sql = f"""IF(
        try_subtract(above.day, below.day) BETWEEN 0 AND {MAX_SESSION_GAP_DAYS},
        below.day + bigint(rint((number - below.number) / (above.number - below.number) * (above.day - below.day))),
        nearest.day)"""
    return with_neighbours.withColumn("predicted_day", expr(prediction_sql)).selectExpr(
        "gbifid",
        "is_test",
        "predicted_day",
        "abs(double(predicted_day) - day) AS error_days",
    )
