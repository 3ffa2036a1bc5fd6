"""Convex hulls of ``(x, y)`` points, using integer microdegrees to keep planar geometry exact."""

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, expr, size, when

from vasculum.columns import quoted

# Pickle the hull UDF by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MICRODEGREES_PER_DEGREE = 1_000_000


def to_microdegrees(column: str) -> Column:
    """Round a coordinate to six decimal places and convert it to integer microdegrees."""
    return expr(
        f"CAST(CAST({quoted(column)} AS DECIMAL(9, 6)) * {MICRODEGREES_PER_DEGREE} AS BIGINT)"
    )


def convex_hull(column: str) -> Column:
    """Return the convex hull vertices, in anticlockwise order, for a sorted array of distinct points.

    Uses a Python UDF because the algorithm needs a stack, which Spark's array functions would copy at every step.
    Arrays of one or two points are returned unchanged and are not sent to the UDF.
    """
    needs_udf = size(column) > 2
    vertices = arrow_udf(_compute_hull_vertices, "array<struct<x: bigint, y: bigint>>")(
        when(needs_udf, col(column))
    )
    return when(needs_udf, vertices).otherwise(col(column))


def _compute_hull_vertices(point_lists: pa.Array) -> pa.Array:
    points = point_lists.values
    x = points.field("x").to_pylist()
    y = points.field("y").to_pylist()

    def is_left_turn(a: int, b: int, c: int) -> bool:
        return (x[b] - x[a]) * (y[c] - y[b]) > (y[b] - y[a]) * (x[c] - x[b])

    def build_monotone_chain(indices: Iterable[int]) -> list[int]:
        stack: list[int] = []
        for index in indices:
            while len(stack) > 1 and not is_left_turn(stack[-2], stack[-1], index):
                stack.pop()
            stack.append(index)
        return stack

    offsets = point_lists.offsets.to_numpy()
    vertex_indices = []
    vertex_counts = np.zeros(len(offsets), np.int32)
    for row in np.flatnonzero(np.diff(offsets)):
        point_indices = range(offsets[row], offsets[row + 1])
        hull = (
            build_monotone_chain(point_indices)
            + build_monotone_chain(reversed(point_indices))[1:-1]
        )
        vertex_indices += hull
        vertex_counts[row + 1] = len(hull)
    return pa.ListArray.from_arrays(
        vertex_counts.cumsum(), points.take(pa.array(vertex_indices, pa.int64()))
    )


def hull_area(column: str) -> Column:
    """Compute a hull's area in square degrees using fan triangulation from its first vertex."""
    hull = quoted(column)
    first, previous = f"{hull}[0]", f"{hull}[i - 1]"
    cross_product = f"({previous}.x - {first}.x) * (p.y - {first}.y) - ({previous}.y - {first}.y) * (p.x - {first}.x)"
    twice_area = f"aggregate(transform({hull}, (p, i) -> IF(i < 2, 0L, {cross_product})), 0L, (total, part) -> total + part)"
    return expr(f"{twice_area} / {2 * MICRODEGREES_PER_DEGREE**2}D")


def hull_to_wkt(column: str) -> Column:
    """Format a hull as a well-known text (WKT) POINT, LINESTRING or POLYGON in degrees."""
    hull = quoted(column)

    def format_points(points: str) -> str:
        return f"array_join(transform({points}, p -> concat(p.x * 0.000001, ' ', p.y * 0.000001)), ', ')"

    return expr(
        f"""
        CASE size({hull}) WHEN 1 THEN concat('POINT (', {format_points(hull)}, ')')
                          WHEN 2 THEN concat('LINESTRING (', {format_points(hull)}, ')')
                          ELSE concat('POLYGON ((', {format_points(f"array_append({hull}, {hull}[0])")}, '))') END"""
    )
