"""Jobs that produce map data. Jobs that accept ``trip_ids`` process all trips by default.

``built`` is the output path of a previous build whose tables are read instead of the raw inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vasculum.columns import TRIP_ID
from vasculum.operators import maps
from vasculum.operators.cleaning import filter_by_values
from vasculum.plans.collection import Collection, Source
from vasculum.plans.published import open_collection


def trip_points(
    spark: SparkSession,
    source: Source,
    *,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None
) -> DataFrame:
    """Return labelled map points for each trip's specimens."""
    return maps.get_labelled_points(
        filter_by_values(
            open_collection(spark, source, built).specimens, TRIP_ID, trip_ids
        )
    )


def trip_extent(
    spark: SparkSession,
    source: Source,
    *,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None
) -> DataFrame:
    """Return the point count and bounding box for each trip."""
    return maps.compute_bounding_boxes(
        filter_by_values(
            open_collection(spark, source, built).specimens, TRIP_ID, trip_ids
        )
    )


def trip_polygons(
    spark: SparkSession,
    source: Source,
    *,
    trip_ids: Sequence[int] | None = None,
    built: str | None = None
) -> DataFrame:
    """Estimate the area each trip covered as the convex hull of its valid coordinates."""
    return maps.compute_convex_hulls(
        filter_by_values(
            open_collection(spark, source, built).specimens, TRIP_ID, trip_ids
        )
    )


def map_grid_counts(
    spark: SparkSession,
    source: Source,
    *,
    cell_degrees: Sequence[float] = maps.CELL_DEGREES
) -> DataFrame:
    """Aggregate all specimens into map markers, with one zoom level per cell size."""
    return maps.build_grid_markers(Collection.of(spark, source).specimens, cell_degrees)


def coordinate_outliers(
    spark: SparkSession, source: Source, *, beyond_km: float = 200
) -> DataFrame:
    """Find specimens more than ``beyond_km`` from their trip's median location, for trips with at least five points."""
    return maps.find_outliers(Collection.of(spark, source).specimens, beyond_km)
