"""Range size metrics for Red List assessments: extent of occurrence and area of occupancy."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators.surveys import plant_lists, survey_points

OCCUPANCY_SQUARE_M = 2_000

Point = Sequence[int]


def taxon_range_sizes(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each taxon's extent of occurrence (convex hull) and area of occupancy (2 km squares).

    Only the northernmost and southernmost points at each easting can be hull vertices, leaving at
    most two points per taxon per metre of map width. A point is also pruned if points to both its
    west and east extend at least as far. Partial hulls are computed per grid column and then
    merged, so their input arrays are bounded by the square width in metres, even for common taxa.
    """
    points = stage(
        plant_lists(observations)
        .join(survey_points(locations, OCCUPANCY_SQUARE_M), "survey")
        .select(F.explode("taxa").alias("taxon"), "square_x", "square_y", "x", "y")
        .distinct()
    )
    square_counts = points.groupBy("taxon", "square_x", "square_y").count()
    occupancy = square_counts.groupBy("taxon").agg(
        F.sum("count").alias("n_points"),
        (F.count("*") * (OCCUPANCY_SQUARE_M**2 // 10**6)).alias("occupancy_km2"),
    )
    extents = (
        get_hull_candidates(points)
        .withColumn(
            "corners",
            F.arrow_udf(_compute_convex_hulls, "array<array<bigint>>")("points"),
        )
        .groupBy("taxon")
        .agg(F.flatten(F.collect_list("corners")).alias("corners"))
        .withColumn(
            "extent_km2", F.arrow_udf(_compute_hull_areas, "double")("corners") / 10**6
        )
    )
    ranges = occupancy.join(extents, "taxon")
    return ranges.select("taxon", "n_points", "extent_km2", "occupancy_km2")


def get_hull_candidates(points: DataFrame) -> DataFrame:
    """Return candidate hull vertices, grouped by taxon, upper or lower hull, and grid column."""
    windows = (
        Window.partitionBy("taxon", "sign")
        .orderBy(ordering)
        .rowsBetween(Window.unboundedPreceding, -1)
        for ordering in (F.asc("x"), F.desc("x"))
    )
    west_max, east_max = (F.max("reach").over(window) for window in windows)
    # Negate y so that the lower hull can reuse the upper hull logic.
    return (
        points.groupBy("taxon", "square_x", "x")
        .agg(F.expr("map(1, max(y), -1, -min(y)) AS ends"))
        .select("taxon", "square_x", "x", F.explode("ends").alias("sign", "reach"))
        .withColumns({"west": west_max, "east": east_max})
        .where("(reach <= west AND reach <= east) IS NOT TRUE")
        .groupBy("taxon", "sign", "square_x")
        .agg(F.expr("collect_list(array(x, sign * reach)) AS points"))
        .select("taxon", "points")
    )


def _compute_convex_hulls(point_sets: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_convex_hull(points) for points in point_sets.to_pylist()],
        point_sets.type,
    )


def _compute_hull_areas(point_sets: pa.Array) -> pa.Array:
    hulls = map(_compute_convex_hull, point_sets.to_pylist())
    areas = [
        sum(_cross_product(hull[0], *edge) for edge in pairwise(hull)) / 2
        for hull in hulls
    ]
    return pa.array(areas, pa.float64())


def _compute_convex_hull(points: Iterable[Point]) -> list[Point]:
    """Return hull vertices anticlockwise, using Andrew's monotone chain with exact integers."""
    sorted_points = sorted(points)
    return _chain(sorted_points) + _chain(reversed(sorted_points))[1:-1]


def _chain(points: Iterable[Point]) -> list[Point]:
    vertices: list[Point] = []
    for point in points:
        while len(vertices) > 1 and _cross_product(*vertices[-2:], point) <= 0:
            vertices.pop()
        vertices.append(point)
    return vertices


def _cross_product(a: Point, b: Point, c: Point) -> int:
    """Return twice the signed area of a triangle; positive for a left turn."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
