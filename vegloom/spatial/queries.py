"""Query entry points that run the spatial analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.sources.tables import load_observations, load_table
from vegloom.spatial import gaps, neighbours, populations, priorities, ranges, squares


def taxon_grid_atlas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the distribution atlas on a 10 km grid."""
    return squares.taxon_grid_atlas(
        load_observations(spark, sf_dir), _load_locations(spark, sf_dir)
    )


def stratified_survey_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample to at most three surveys per grid square and habitat."""
    return squares.draw_stratified_sample(
        load_observations(spark, sf_dir),
        _load_locations(spark, sf_dir),
        load_table(spark, sf_dir, "habitat_labels"),
    )


def nearby_survey_dissimilarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the vegetation of surveys within 250 m, to find boundaries between communities."""
    observations = load_observations(spark, sf_dir)
    return neighbours.nearby_survey_dissimilarity(
        observations, _load_locations(spark, sf_dir)
    )


def protected_populations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster each protected plant's occurrences into populations, with a 1 km link distance."""
    return populations.cluster_plant_populations(
        load_observations(spark, sf_dir),
        load_table(spark, sf_dir, "taxon_reference"),
        _load_locations(spark, sf_dir),
    )


def taxon_range_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each plant's extent of occurrence and area of occupancy."""
    return ranges.taxon_range_sizes(
        load_observations(spark, sf_dir), _load_locations(spark, sf_dir)
    )


def conservation_priority_squares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select, in priority order, 1 km squares that cover every protected plant three times."""
    return priorities.select_priority_squares(
        load_observations(spark, sf_dir),
        load_table(spark, sf_dir, "taxon_reference"),
        _load_locations(spark, sf_dir),
    )


def survey_gap_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the distance to the nearest recent survey for each 1 km square in the region."""
    return gaps.build_survey_gap_map(
        load_observations(spark, sf_dir), _load_locations(spark, sf_dir)
    )


def _load_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "survey_locations")
