"""Find encounters between trips using a spatiotemporal proximity join."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from vasculum.columns import DAY_OFFSET, LATITUDE, LONGITUDE, SURNAME, TRIP_ID
from vasculum.functions.geometry import (
    EARTH_RADIUS_KM,
    distance_km,
    has_usable_coordinates,
)
from vasculum.operators.cleaning import filter_clustered_rows
from vasculum.scaling.joins import join_hot
from vasculum.sources.scratch import materialize

# Cartesian coordinates on the unit sphere, so the grid has no antimeridian discontinuity or polar distortion.
_AXES = {
    "x": "cos(radians(latitude)) * cos(radians(longitude))",
    "y": "cos(radians(latitude)) * sin(radians(longitude))",
    "z": "sin(radians(latitude))",
}
_CELL_KEY = [*_AXES, "period"]
# Cell width as a multiple of the search radius. Wider cells mean fewer lookups but more distance checks per cell.
_CELL_WIDTH = 3


def find_encounters(specimens: DataFrame, max_days: int, max_km: float) -> DataFrame:
    """Return one row per pair of trips with usable points at most ``max_days`` and ``max_km`` apart.

    Identical points are deduplicated and assigned a ``spot`` ID. Each is compared only with other trips' points
    in grid cells within the search radius, which avoids pairwise comparisons inside large trips.
    """
    points = filter_clustered_rows(specimens).filter(
        has_usable_coordinates() & col(DAY_OFFSET).isNotNull()
    )
    point_counts = points.groupBy(
        TRIP_ID, LATITUDE, LONGITUDE, DAY_OFFSET, SURNAME
    ).count()
    renamed = point_counts.toDF(
        "trip", "latitude", "longitude", "day", "surname", "points"
    )
    unique_points = materialize(
        renamed.withColumn("spot", monotonically_increasing_id())
    )

    def explode_to_cells(suffix: str, radius_factor: int) -> DataFrame:
        """Replicate each point to all cells within ``radius_factor`` times the limits, and suffix its columns."""
        max_chord = max_km / EARTH_RADIUS_KM + 1e-9
        cell_width = _CELL_WIDTH * max_chord
        cell_days = _CELL_WIDTH * max(max_days, 1)
        cell_ranges = {
            axis: [
                f"floor(({axis_sql} {sign} {radius_factor * min(max_chord, math.pi)}D) / {cell_width}D)"
                for sign in "-+"
            ]
            for axis, axis_sql in _AXES.items()
        }
        cell_ranges["period"] = [
            f"(CAST(day AS DECIMAL(20)) {sign} {radius_factor * max_days:d}) DIV {cell_days}"
            for sign in "-+"
        ]
        point_cells = unique_points
        for axis, (low, high) in cell_ranges.items():
            point_cells = point_cells.selectExpr(
                "*", f"explode(sequence({low}, {high})) AS {axis}"
            )
        return point_cells.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in unique_points.columns}
        )

    grid_index = explode_to_cells("b", 0)
    probes = join_hot(
        explode_to_cells("a", 1),
        grid_index.select(*_CELL_KEY, "trip_b").distinct(),
        _CELL_KEY,
    ).filter("trip_a < trip_b")
    matched_points = (
        join_hot(probes, grid_index, [*_CELL_KEY, "trip_b"])
        .withColumn(
            "km", distance_km("latitude_a", "longitude_a", "latitude_b", "longitude_b")
        )
        .filter(expr(f"abs(day_a - day_b) <= {max_days:d}") & (col("km") <= max_km))
        .selectExpr(
            "trip_a",
            "trip_b",
            "km",
            "(surname_a = surname_b) IS TRUE AS same",
            "stack(2, spot_a, day_a, points_a, 0L, spot_b, day_b, 0L, points_b) AS (spot, day, in_a, in_b)",
        )
    )
    grouped_by_point = matched_points.groupBy(
        "trip_a", "trip_b", "spot", "day", "in_a", "in_b"
    )
    return (
        grouped_by_point.agg(expr("min(km) AS km"), expr("bool_or(same) AS same"))
        .groupBy("trip_a", "trip_b")
        .agg(
            expr("sum(in_a) AS specimens_a"),
            expr("sum(in_b) AS specimens_b"),
            expr("min(km) AS nearest_km"),
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("bool_or(same) AS same_surname"),
        )
    )
