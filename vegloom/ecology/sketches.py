"""Approximate per-taxon statistics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.operators.surveys import plant_lists

# 2^14 registers: at most about 8 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14

ALTITUDE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_yearly_survey_sketches(
    observations: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of survey IDs for each ``taxon`` and ``survey_year``."""
    # Hash the IDs first because the sketch would ignore empty strings.
    return (
        observations.dropna(subset=["lb_nom", "numero_releve", "date_min"])
        .groupBy(
            F.col("lb_nom").alias("taxon"), F.year("date_min").alias("survey_year")
        )
        .agg(F.hll_sketch_agg(F.xxhash64("numero_releve"), precision).alias("sketch"))
    )


def estimate_yearly_survey_counts(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct survey counts per taxon from the sketches."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("taxon").orderBy("survey_year")
    )
    return sketches.select(
        "taxon",
        "survey_year",
        F.hll_sketch_estimate("sketch").alias("surveys_in_year"),
        F.hll_sketch_estimate(cumulative_sketch).alias("surveys_so_far"),
    )


def estimate_survey_counts_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct survey counts per taxon over an inclusive year range from the sketches."""
    return (
        sketches.where(F.col("survey_year").between(first_year, last_year))
        .groupBy("taxon")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_surveys"))
    )


def estimate_altitude_quantiles(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Return the minimum, maximum and approximate quantiles of survey altitude per taxon.

    The relative rank error is at most 1 / ``accuracy``.
    """
    quantiles = F.percentile_approx(
        "altitude", list(ALTITUDE_QUANTILES.values()), accuracy
    )
    return (
        plant_lists(observations)
        .where(F.col("altitude").isNotNull())
        .select("altitude", F.explode("taxa").alias("taxon"))
        .groupBy("taxon")
        .agg(
            F.count("*").alias("n_surveys"),
            F.min("altitude").alias("lowest"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(ALTITUDE_QUANTILES)
            ),
            F.max("altitude").alias("highest"),
        )
    )
