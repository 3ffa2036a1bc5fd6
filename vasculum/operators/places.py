"""Coordinate imputation and georeferencing for specimens with missing coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from vasculum.columns import DAY_OFFSET, LATITUDE, LONGITUDE, SURNAME
from vasculum.functions.evaluation import prevent_inlining
from vasculum.functions.geometry import distance_km, has_usable_coordinates
from vasculum.functions.text import phrase
from vasculum.operators.cleaning import valid_trip_id
from vasculum.operators.keys import composite_key
from vasculum.operators.similarity import match_to_targets
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import compute_lower_medians, with_position
from vasculum.sources.scratch import materialize

# Imputation sources in priority order, each with the join keys that match a specimen to a donor.
_IMPUTATION_KEYS = {
    "collecting_event": ["trip", "event_key"],
    "collector_day": ["trip", SURNAME, DAY_OFFSET],
}

_LOCALITY_KEY = ["countrycode", "locality_key"]


def impute_coordinates(specimens: DataFrame) -> DataFrame:
    """Keep usable coordinates and impute the rest from the same collecting event, or else the same collector and day."""
    keyed = specimens.select(
        "gbifid",
        valid_trip_id().alias("trip"),
        composite_key().alias("event_key"),
        SURNAME,
        DAY_OFFSET,
        when(has_usable_coordinates(), struct("gbifid", LATITUDE, LONGITUDE)).alias(
            "specimen"
        ),
    )
    donors = keyed.filter("specimen IS NOT NULL")
    first_donor_sql = f"""named_struct(
        'gbifid', min(gbifid),
        '{LATITUDE}', min_by(specimen.{LATITUDE}, gbifid),
        '{LONGITUDE}', min_by(specimen.{LONGITUDE}, gbifid))"""
    # Limit the joins to imputable specimens: those with a valid trip ID but no usable coordinates.
    is_imputable = expr("specimen IS NULL AND trip IS NOT NULL")
    recipients = keyed.filter(is_imputable)
    for source_name, join_keys in _IMPUTATION_KEYS.items():
        donor_lookup = (
            donors.dropna(subset=join_keys)
            .groupBy(join_keys)
            .agg(expr(first_donor_sql).alias(source_name))
        )
        recipients = join_hot(recipients, donor_lookup, join_keys, "left")

    sources = ["specimen", *_IMPUTATION_KEYS]
    when_clauses = " ".join(
        f"WHEN {source} IS NOT NULL THEN '{source}'" for source in sources
    )
    combined = recipients.unionByName(
        keyed.filter(~is_imputable), allowMissingColumns=True
    )
    return combined.withColumn("point", coalesce(*sources)).selectExpr(
        "gbifid",
        f"CASE {when_clauses} ELSE 'none' END AS coordinate_source",
        "point.gbifid AS donor_gbifid",
        f"point.{LATITUDE} AS latitude",
        f"point.{LONGITUDE} AS longitude",
    )


def _with_locality_key(specimens: DataFrame) -> DataFrame:
    with_locality = specimens.filter("countrycode IS NOT NULL AND locality IS NOT NULL")
    keyed = with_locality.withColumn(
        "locality_key", prevent_inlining(phrase("locality"))
    ).filter("locality_key <> ''")
    return keyed.withColumn("is_located", has_usable_coordinates())


def rank_localities(specimens: DataFrame) -> DataFrame:
    """Rank each country's localities by the number of specimens that need georeferencing."""
    counts = (
        _with_locality_key(specimens)
        .withColumn("trip", valid_trip_id())
        .groupBy(_LOCALITY_KEY)
        .agg(
            expr("count_if(NOT is_located) AS unlocated"),
            expr("count_if(is_located) AS located"),
            expr("count(DISTINCT IF(is_located, NULL, datasetkey)) AS datasets"),
            expr("count(DISTINCT IF(is_located, NULL, trip)) AS trips"),
        )
    )
    incomplete = counts.filter("unlocated > 0").selectExpr(
        "*", "-unlocated AS most_first"
    )
    return with_position(
        incomplete, ["countrycode"], ["most_first", "locality_key"]
    ).drop("most_first")


def gazetteer(specimens: DataFrame, tolerance_km: float) -> DataFrame:
    """Compute each georeferenced locality's median point, median distance to it and point count within tolerance."""
    georeferenced = _with_locality_key(specimens.filter(has_usable_coordinates()))
    points = materialize(
        georeferenced.select(*_LOCALITY_KEY, LATITUDE, LONGITUDE, "datasetkey")
    )
    centres = compute_lower_medians(points, _LOCALITY_KEY, [LATITUDE, LONGITUDE])
    centres = centres.toDF(*_LOCALITY_KEY, "point_count", "latitude", "longitude")
    distance = distance_km(LATITUDE, LONGITUDE, "latitude", "longitude")
    distances = materialize(
        join_hot(points, centres, _LOCALITY_KEY).withColumn("spread_km", distance)
    )

    within_tolerance = col("spread_km") <= tolerance_km
    support = distances.groupBy(centres.columns).agg(
        count_if(within_tolerance).alias("agreeing_points"),
        count_distinct(when(within_tolerance, col("datasetkey"))).alias(
            "agreeing_datasets"
        ),
    )
    stats = support.join(
        compute_lower_medians(distances, _LOCALITY_KEY, ["spread_km"]), _LOCALITY_KEY
    )
    return stats.select(
        *centres.columns, "spread_km", "agreeing_points", "agreeing_datasets"
    )


def match_similar_localities(
    specimens: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy match each locality without usable coordinates to one georeferenced locality in the same country."""
    localities = materialize(
        _with_locality_key(specimens)
        .groupBy(_LOCALITY_KEY)
        .agg(
            expr("coalesce(min(IF(is_located, gbifid, NULL)), min(gbifid)) AS id"),
            expr("bool_or(is_located) AS is_located"),
        )
    )
    texts = localities.selectExpr(
        "id",
        "countrycode AS scope",
        "locality_key AS phrase",
        "is_located AS is_target",
    )
    matched = localities.filter("NOT is_located").join(
        match_to_targets(texts, min_similarity), "id"
    )
    donors = localities.filter("is_located").selectExpr(
        "id AS target_id", "locality_key AS matched_locality_key"
    )
    return join_hot(matched, donors, "target_id").selectExpr(
        *_LOCALITY_KEY,
        "matched_locality_key",
        "similarity",
        "target_id AS donor_gbifid",
    )
