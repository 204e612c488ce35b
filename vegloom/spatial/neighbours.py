"""Vegetation dissimilarity between nearby surveys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import tiled_join
from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div
from vegloom.operators.surveys import survey_points, taxon_weights

CELL_KEY = ["cell_x", "cell_y"]

# The cell itself and half of its neighbours, so each pair of adjacent cells is joined only once.
_HALF_NEIGHBOURHOOD_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def with_grid_cells(points_df: DataFrame, cell_size_m: int) -> DataFrame:
    """Add ``cell_x`` and ``cell_y``, the square grid cell containing each point ``(x, y)``."""
    return points_df.withColumns(
        {f"cell_{axis}": floor_div(F.col(axis), cell_size_m) for axis in "xy"}
    )


def explode_cell_offsets(
    df: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    """Replicate each row once per ``(dx, dy)`` offset, shifting its grid cell by that offset."""
    offset_array = F.array(
        *(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets)
    )
    return df.select("*", F.inline(offset_array)).withColumns(
        {f"cell_{axis}": F.col(f"cell_{axis}") + F.col(f"d{axis}") for axis in "xy"}
    )


def squared_distance(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean distance, which is exact for integer coordinates."""
    return dx * dx + dy * dy


def nearby_survey_dissimilarity(
    observations: DataFrame, locations: DataFrame, radius_m: int = 250
) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity of every pair of surveys at most ``radius_m`` apart.

    Surveys are joined only within the same or adjacent cells of a grid whose cell size equals the
    radius, and skewed cells are split into tiles. Taxon weights are attached before the join, so
    the resulting pairs are never shuffled.
    """
    profiles_df = (
        taxon_weights(observations)
        .groupBy("survey")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("taxon", "tenths"))).alias(
                "weights"
            ),
            F.sum("tenths").alias("total"),
        )
    )
    sites_df = stage(
        with_grid_cells(profiles_df.join(survey_points(locations), "survey"), radius_m)
    )
    site_struct = F.struct("x", "y", "weights", "total")
    left_df = sites_df.select(
        *CELL_KEY, F.col("survey").alias("host"), site_struct.alias("a")
    )
    right_df = sites_df.select(
        *CELL_KEY, F.col("survey").alias("guest"), site_struct.alias("b")
    )
    candidates_df = tiled_join(
        left_df,
        explode_cell_offsets(right_df, _HALF_NEIGHBOURHOOD_OFFSETS),
        CELL_KEY,
        ("host", "guest"),
    )

    distance_sq = squared_distance(
        F.col("a.x") - F.col("b.x"), F.col("a.y") - F.col("b.y")
    )
    is_canonical_pair = (
        (F.col("dx") != 0) | (F.col("dy") != 0) | (F.col("host") < F.col("guest"))
    )
    shared_taxa = F.array_intersect(F.map_keys("a.weights"), F.map_keys("b.weights"))
    shared_weight = F.aggregate(
        "shared",
        F.lit(0),
        lambda acc, taxon: acc
        + F.least(F.col("a.weights")[taxon], F.col("b.weights")[taxon]),
    )
    total_weight = F.col("a.total") + F.col("b.total")
    return (
        candidates_df.where(is_canonical_pair & (distance_sq <= radius_m**2))
        .withColumn("shared", shared_taxa)
        .select(
            F.least("host", "guest").alias("survey_a"),
            F.greatest("host", "guest").alias("survey_b"),
            F.sqrt(distance_sq).alias("distance_m"),
            F.size("shared").cast("long").alias("n_shared"),
            ((total_weight - 2 * shared_weight) / total_weight).alias("dissimilarity"),
        )
    )
