"""Aggregate and sample surveys by 10 km grid square."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators.records import cell_records
from vegloom.operators.surveys import plant_lists, survey_habitats, survey_points

_SQUARE_KEY = ["square_x", "square_y"]


def taxon_grid_atlas(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Return survey counts, last-seen date and number of later surveys per taxon and square.

    Later surveys are counted from each square's daily totals, so the window partition size is
    bounded by the number of distinct dates.
    """
    located_surveys = stage(
        plant_lists(observations)
        .join(survey_points(locations), "survey")
        .select(*_SQUARE_KEY, "date", "taxa")
    )
    square_window = Window.partitionBy(_SQUARE_KEY)
    n_on_day = F.col("n_on_day")
    n_later = (
        F.sum(n_on_day).over(square_window.orderBy(F.desc_nulls_last("date")))
        - n_on_day
    )
    # Wrap the date in a struct to make the join key null-safe for undated surveys.
    daily_counts = (
        located_surveys.groupBy(*_SQUARE_KEY, "date")
        .agg(F.count("*").alias("n_on_day"))
        .select(
            *_SQUARE_KEY,
            F.struct("date").alias("day"),
            F.sum(n_on_day).over(square_window).alias("n_surveys"),
            F.when(F.isnotnull("date"), n_later).alias("n_since"),
        )
    )
    return (
        located_surveys.withColumn("taxon", F.explode("taxa"))
        .groupBy("taxon", *_SQUARE_KEY)
        .agg(
            F.count("*").alias("n_with"),
            F.struct(F.max("date").alias("date")).alias("day"),
        )
        .join(daily_counts, [*_SQUARE_KEY, "day"])
        .withColumn("last_seen", F.col("day.date"))
        .select("taxon", *_SQUARE_KEY, "n_with", "n_surveys", "last_seen", "n_since")
    )


def draw_stratified_sample(
    observations: DataFrame,
    locations: DataFrame,
    labels: DataFrame,
    per_group: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``per_group`` surveys with taxa from each square and habitat.

    Surveys are ordered by a seeded hash of the survey number, so the sample is independent of row
    order and partitioning. Spark applies the per-group limit in each task before the shuffle.
    """
    stratum_key = [*_SQUARE_KEY, "habitat"]
    eligible = stage(
        cell_records(observations)
        .select("survey")
        .distinct()
        .join(survey_points(locations), "survey")
        .join(survey_habitats(labels), "survey")
        .select(*stratum_key, "survey")
    )
    sample_window = Window.partitionBy(stratum_key).orderBy(
        F.xxhash64(F.lit(seed), "survey"), "survey"
    )
    return (
        eligible.withColumn("draw_no", F.row_number().over(sample_window))
        .where(F.col("draw_no") <= per_group)
        .join(
            eligible.groupBy(stratum_key).agg(F.count("*").alias("n_available")),
            stratum_key,
        )
        .select(*stratum_key, "draw_no", "survey", "n_available")
    )
