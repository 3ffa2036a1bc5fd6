"""Geospatial operators for specimen and trip maps: points, bounding boxes, convex hulls and markers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    shiftright,
    when,
)

from vasculum.columns import LATITUDE, LONGITUDE, RECORD_NUMBER, SURNAME, TRIP_ID
from vasculum.functions import geometry, hulls
from vasculum.functions.numbers import main_number
from vasculum.operators.cleaning import filter_clustered_rows, valid_trip_id
from vasculum.scaling.joins import join_hot
from vasculum.scaling.ordered import compute_lower_medians

CELL_DEGREES = (8.0, 1.0, 0.125)

# Partial convex hulls are computed per longitude strip, each 2^16 microdegrees wide.
_STRIP_BITS = 16


def get_labelled_points(specimens: DataFrame) -> DataFrame:
    """Return specimens with a valid trip ID and both coordinates, labelled like "Arn - 12 (GBIF ID: 7)"."""
    label = concat_ws(
        "",
        SURNAME,
        lit(" - "),
        main_number(RECORD_NUMBER),
        lit(" (GBIF ID: "),
        "gbifid",
        lit(")"),
    )
    points = filter_clustered_rows(specimens).filter(geometry.has_coordinates())
    return points.select(TRIP_ID, "gbifid", LATITUDE, LONGITUDE, label.alias("label"))


def compute_bounding_boxes(specimens: DataFrame) -> DataFrame:
    """Compute each trip's point count and min/max bounding box. Bounds are null for trips with no points."""
    points = filter_clustered_rows(specimens).select(
        TRIP_ID,
        when(geometry.has_coordinates(), col(LATITUDE)).alias("latitude"),
        when(geometry.has_coordinates(), col(LONGITUDE)).alias("longitude"),
    )
    bounds = [
        f"{agg}({axis}) AS {agg}_{axis}"
        for axis in ("latitude", "longitude")
        for agg in ("min", "max")
    ]
    return points.groupBy(TRIP_ID).agg(
        expr("count(latitude) AS point_count"), *map(expr, bounds)
    )


def compute_convex_hulls(specimens: DataFrame) -> DataFrame:
    """Compute the convex hull of each trip's usable points in the longitude/latitude plane.

    Partial hulls can be merged, so no task needs all of a trip's points. Points are reduced to the two
    extremes per longitude, then to the hull vertices per strip, and only those enter the final merge.
    """
    points = (
        filter_clustered_rows(specimens)
        .filter(geometry.has_usable_coordinates())
        .select(
            TRIP_ID,
            hulls.to_microdegrees(LONGITUDE).alias("x"),
            hulls.to_microdegrees(LATITUDE).alias("y"),
        )
    )
    meridian_hulls = points.groupBy(TRIP_ID, "x").agg(
        expr("count(DISTINCT y) AS distinct_points"),
        expr(
            "array_distinct(array(struct(x, min(y) AS y), struct(x, max(y) AS y))) AS hull"
        ),
    )
    strip_hulls = _merge_hulls(
        meridian_hulls.withColumn("strip", shiftright("x", _STRIP_BITS)),
        [TRIP_ID, "strip"],
    )
    return _merge_hulls(strip_hulls, [TRIP_ID]).select(
        TRIP_ID,
        "distinct_points",
        expr("bigint(size(hull)) AS corners"),
        hulls.hull_area("hull").alias("area_sq_degrees"),
        hulls.hull_to_wkt("hull").alias("outline_wkt"),
    )


def _merge_hulls(partial_hulls: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = partial_hulls.groupBy(*keys).agg(
        expr("sum(distinct_points) AS distinct_points"),
        expr("sort_array(flatten(collect_list(hull))) AS points"),
    )
    return merged.select(
        *keys, "distinct_points", hulls.convex_hull("points").alias("hull")
    )


def build_grid_markers(
    specimens: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES
) -> DataFrame:
    """Build one marker per zoom level and non-empty grid cell, at the centroid of the cell's specimens."""
    zooms = posexplode(lit([float(size) for size in cell_degrees])).alias(
        "level", "size"
    )
    points = specimens.filter(geometry.has_coordinates_in_range()).select(
        LATITUDE, LONGITUDE, valid_trip_id().alias("trip"), zooms
    )
    return points.groupBy(
        expr("level + 1L AS zoom"),
        expr(f"floor({LONGITUDE} / size) AS cell_x"),
        expr(f"floor({LATITUDE} / size) AS cell_y"),
    ).agg(
        expr("count(*) AS specimens"),
        expr("count(DISTINCT trip) AS trips"),
        avg(LATITUDE).alias("marker_latitude"),
        avg(LONGITUDE).alias("marker_longitude"),
    )


def find_outliers(
    specimens: DataFrame, threshold_km: float = 200, min_points: int = 5
) -> DataFrame:
    """Find specimens more than ``threshold_km`` from their trip's centre, the exact median of its points."""
    points = (
        filter_clustered_rows(specimens)
        .filter(geometry.has_coordinates_in_range())
        .select("gbifid", TRIP_ID, LATITUDE, LONGITUDE)
    )
    distance = geometry.distance_km(
        LATITUDE, LONGITUDE, "centre_latitude", "centre_longitude"
    )
    centres = compute_lower_medians(points, [TRIP_ID], [LATITUDE, LONGITUDE]).filter(
        col("rows") >= min_points
    )
    return (
        join_hot(
            points,
            centres.toDF(TRIP_ID, "rows", "centre_latitude", "centre_longitude"),
            TRIP_ID,
        )
        .select(
            "gbifid",
            TRIP_ID,
            "centre_latitude",
            "centre_longitude",
            distance.alias("distance_km"),
        )
        .filter(col("distance_km") > threshold_km)
    )
