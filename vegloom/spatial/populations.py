"""Cluster occurrences of watchlist plants into populations by single-linkage distance."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.components import connected_components
from vegloom.distributed.staging import stage
from vegloom.operators.records import cell_records
from vegloom.operators.surveys import survey_points
from vegloom.spatial.neighbours import (
    CELL_KEY,
    squared_distance,
    explode_cell_offsets,
    with_grid_cells,
)
from vegloom.taxonomy.checklist import deduplicate_by_name

_PATCH_KEY = ["taxon", *CELL_KEY]

# Offsets of cells within link distance. Only east and due north, so each pair is compared once.
_EAST_OFFSETS = [(dx, dy) for dx in (1, 2) for dy in range(-2, 3)]
_NORTH_OFFSETS = [(0, 1), (0, 2)]


def cluster_plant_populations(
    observations: DataFrame,
    checklist: DataFrame,
    locations: DataFrame,
    watch_status: str = "protected",
    link_m: int = 1000,
) -> DataFrame:
    """Return the first survey, size and centroid of each population.

    Occurrences at most ``link_m`` apart are linked. Grid cells are small enough that all
    occurrences of a taxon in one cell (a *patch*) are linked. Patches are pre-aggregated and used
    as the graph's nodes, so dense locations add no extra edges.
    """
    watchlist_taxa = (
        deduplicate_by_name(checklist)
        .where(F.col("watch_status") == watch_status)
        .select("taxon")
    )
    occurrence_points = (
        cell_records(observations)
        .join(stage(watchlist_taxa), "taxon", "left_semi")
        .select("survey", "taxon")
        .distinct()
        .join(survey_points(locations), "survey")
    )
    occurrences = stage(
        with_grid_cells(occurrence_points, math.isqrt(link_m**2 // 2) + 1)
    )
    patches = stage(
        occurrences.groupBy(_PATCH_KEY)
        .agg(
            F.min("survey").alias("first_survey"),
            F.count("*").alias("n_surveys"),
            *(F.sum(F.col(axis).cast("double")).alias(f"sum_{axis}") for axis in "xy"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    boundaries = _get_boundary_points(occurrences).join(
        patches.select(*_PATCH_KEY, "node"), _PATCH_KEY
    )
    n_surveys = F.sum("n_surveys")
    return (
        patches.join(
            connected_components(_build_patch_edges(boundaries, link_m)), "node", "left"
        )
        .groupBy("taxon", F.coalesce("component", "node").alias("population"))
        .agg(
            F.min("first_survey").alias("first_survey"),
            n_surveys.alias("n_surveys"),
            *(
                (F.sum(f"sum_{axis}") / n_surveys).alias(f"centre_{axis}")
                for axis in "xy"
            ),
        )
        .drop("population")
    )


def _get_boundary_points(occurrences: DataFrame) -> DataFrame:
    """Return the outermost occurrences on each 1 m grid line, per patch and direction.

    Only these points can be nearest to another cell in that direction. The size of each
    ``outline`` array is bounded by the cell width in metres.
    """
    projections = F.array(
        F.struct(
            F.lit(True).alias("eastward"),
            F.col("y").alias("line"),
            F.col("x").alias("at"),
        ),
        F.struct(
            F.lit(False).alias("eastward"),
            F.col("x").alias("line"),
            F.col("y").alias("at"),
        ),
    )
    return (
        occurrences.select(*_PATCH_KEY, F.inline(projections))
        .groupBy(*_PATCH_KEY, "eastward", "line")
        .agg(F.min("at").alias("near"), F.max("at").alias("far"))
        .groupBy(*_PATCH_KEY, "eastward")
        .agg(F.collect_list(F.struct("line", "near", "far")).alias("outline"))
    )


def _build_patch_edges(boundaries: DataFrame, link_m: int) -> DataFrame:
    def has_point_in_range(source: Column) -> Column:
        def is_in_range(target: Column) -> Column:
            distance_sq = squared_distance(
                target["near"] - source["far"], target["line"] - source["line"]
            )
            return distance_sq <= link_m**2

        return F.exists("outline", is_in_range)

    source_boundaries = boundaries.withColumnsRenamed(
        {"node": "a", "outline": "start_outline"}
    )
    return (
        explode_cell_offsets(source_boundaries, _EAST_OFFSETS + _NORTH_OFFSETS)
        .where(F.col("eastward") == (F.col("dx") > 0))
        .join(boundaries.withColumnRenamed("node", "b"), [*_PATCH_KEY, "eastward"])
        .where(F.exists("start_outline", has_point_in_range))
        .select("a", "b")
    )
