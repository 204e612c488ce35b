"""Vegetation change over time: taxon trends and plot turnover."""

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.operators.surveys import plant_lists, survey_plots, taxon_frequencies

_SLOPE_TOLERANCE = 1e-12


def taxon_trends(observations: DataFrame) -> DataFrame:
    """Compute each taxon's mean yearly frequency in dated surveys and its least-squares slope.

    Years in which a taxon is absent contribute zero to both sums, so no zero-filling is needed.
    """
    dated_df = (
        plant_lists(observations).select(F.year("date").alias("year"), "taxa").dropna()
    )
    yearly_df = stage(taxon_frequencies(dated_df, "year"))
    years = sorted(yearly_df.agg(F.collect_set("year")).first()[0])
    mean_year = fmean(years) if years else 0.0
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)

    frequency = F.col("n_with") / F.col("n_surveys")
    slope = F.try_divide(
        F.sum(frequency * (F.col("year") - mean_year)), F.lit(sum_of_squares)
    )
    return yearly_df.groupBy("taxon").agg(
        F.sum("n_with").alias("n_surveys"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.sum(frequency) / len(years)).alias("mean_frequency"),
        F.when(F.abs(slope) < _SLOPE_TOLERANCE, 0.0).otherwise(slope).alias("slope"),
    )


def plot_turnover(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Count taxa kept, gained and lost between consecutive dated surveys of each permanent plot."""
    dated_df = plant_lists(observations).select("survey", "date", "taxa").dropna()
    visits_df = add_row_numbers(
        dated_df.join(survey_plots(locations), "survey"),
        "visit",
        ["date", "survey"],
        ["plot_code"],
    )
    previous_df = visits_df.select(
        "plot_code",
        (F.col("visit") + 1).alias("visit"),
        F.struct("survey", "date", "taxa").alias("previous"),
    )
    n_kept = F.size(F.array_intersect("taxa", "previous.taxa")).cast("long")
    n_gained = F.size("taxa") - n_kept
    n_lost = F.size("previous.taxa") - n_kept
    return visits_df.join(previous_df, ["plot_code", "visit"]).select(
        "survey",
        "plot_code",
        F.col("previous.survey").alias("previous_survey"),
        F.datediff("date", "previous.date").alias("days_between"),
        n_kept.alias("n_kept"),
        n_gained.alias("n_gained"),
        n_lost.alias("n_lost"),
        ((n_gained + n_lost) / (n_kept + n_gained + n_lost)).alias("turnover"),
    )
