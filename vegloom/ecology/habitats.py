"""Taxon composition of habitats. Only surveys with both a habitat label and taxa are included.

All analyses start from counts per habitat and taxon, so window partition sizes are bounded by the
number of taxa or habitats.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div, literal_array
from vegloom.operators.surveys import labelled_lists, taxon_frequencies

CONSTANCY_CLASSES = ("I", "II", "III", "IV", "V")

# 1 - exp(-40) rounds to 1 in double precision.
_NEGLIGIBLE_EXPONENT = 40
_POWERS_OF_TWO = [2**bit for bit in range(62)]


def synoptic_table(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each taxon's constancy, constancy class (20% bins) and rank within each habitat."""
    n_with = F.col("n_with")
    n_surveys = F.col("n_surveys")
    class_index = floor_div(len(CONSTANCY_CLASSES) * n_with - 1, n_surveys).cast("int")
    rank_window = Window.partitionBy("habitat").orderBy(n_with.desc(), "taxon")
    return taxon_frequencies(
        labelled_lists(observations, labels), "habitat"
    ).withColumns(
        {
            "constancy": n_with / n_surveys,
            "constancy_class": F.get(literal_array(CONSTANCY_CLASSES), class_index),
            "taxon_pos": F.row_number().over(rank_window).cast("long"),
        }
    )


def diagnostic_taxa(
    observations: DataFrame, labels: DataFrame, min_surveys: int = 3
) -> DataFrame:
    """Rank the taxa overrepresented in each habitat by the phi coefficient of fidelity."""
    frequencies_df = stage(
        taxon_frequencies(labelled_lists(observations, labels), "habitat")
    )
    habitat_sizes_df = frequencies_df.select("habitat", "n_surveys").distinct()
    counts_df = frequencies_df.withColumns(
        {
            "n_all": F.sum("n_with").over(Window.partitionBy("taxon")),
            "n_total": habitat_sizes_df.agg(F.sum("n_surveys")).scalar(),
        }
    )
    # Cast to decimal so that products of large counts, and thus the numerator's sign, are exact.
    n_in, n_all, n_habitat, n_total = (
        F.col(name).cast("decimal(18,0)")
        for name in ("n_with", "n_all", "n_surveys", "n_total")
    )
    numerator = n_total * n_in - n_habitat * n_all
    marginal_product = (n_habitat * (n_total - n_habitat)).cast("double") * (
        n_all * (n_total - n_all)
    ).cast("double")
    phi = (numerator.cast("double") / F.sqrt(marginal_product)).alias("phi")
    rank_window = Window.partitionBy("habitat").orderBy(
        F.round("phi", 9).desc(), "taxon"
    )
    return (
        counts_df.where((numerator > 0) & (n_in >= min_surveys))
        .select("habitat", "taxon", F.col("n_with").alias("n_in"), "n_all", phi)
        .withColumn("fidelity_pos", F.row_number().over(rank_window).cast("long"))
    )


def doubtful_habitat_labels(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Find surveys whose taxa fit another habitat better than the assigned one.

    Fit is the leave-one-out mean constancy of the survey's taxa in a habitat. Habitats that share
    no taxon with the survey have fit 0, so they cannot be a better match and are not scored.
    """
    labelled_df = stage(labelled_lists(observations, labels))
    counts_df = stage(
        taxon_frequencies(labelled_df, "habitat").withColumnRenamed(
            "habitat", "candidate"
        )
    )
    is_assigned = F.col("candidate") == F.col("habitat")
    n_left_out = is_assigned.cast("long")
    n_taxa = F.col("n_taxa")
    fit = F.try_divide(
        F.sum("n_with") - n_left_out * n_taxa,
        n_taxa * (F.max("n_surveys") - n_left_out),
    )
    # Repartition by survey before exploding, to avoid shuffling the far more numerous candidates.
    fits_df = (
        labelled_df.repartition(get_target_parallelism(labels.sparkSession), "survey")
        .withColumn("n_taxa", F.size("taxa"))
        .withColumn("taxon", F.explode("taxa"))
        .join(counts_df, "taxon")
        .groupBy("survey", "habitat", "n_taxa", "candidate")
        .agg(fit.alias("fit"))
        .where(F.col("fit").isNotNull())
    )
    sort_key = F.struct(-F.round("fit", 12), "candidate")
    return (
        fits_df.groupBy("survey", "habitat")
        .agg(
            F.max(F.when(is_assigned, F.col("fit"))).alias("own_fit"),
            F.min_by("candidate", sort_key).alias("best_habitat"),
            F.min_by("fit", sort_key).alias("best_fit"),
        )
        .where(F.round("best_fit", 12) > F.round("own_fit", 12))
    )


def habitat_rarefaction(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each habitat's Chao2 estimate and expected richness at 1, 2, 4, ... and all surveys.

    The expectation is exact rather than simulated: each taxon contributes its probability of
    appearing in the sample, which depends only on the number of surveys that contain it.
    """
    n_with = F.col("n_with")
    n_surveys = F.col("n_surveys")
    n_taxa_in_group = F.col("n_alike")
    sample_sizes = F.filter(
        literal_array(_POWERS_OF_TWO, "bigint"), lambda power: power < n_surveys
    )
    uniques, duplicates = (
        F.sum(F.when(n_with == n, n_taxa_in_group).otherwise(0)) for n in (1, 2)
    )
    n_undetected = (
        (n_surveys - 1) / n_surveys * uniques * (uniques - 1) / (2 * (duplicates + 1))
    )
    detection_prob = 1 - _hypergeometric_zero_probability(
        n_with, F.col("effort"), n_surveys
    )
    return (
        taxon_frequencies(labelled_lists(observations, labels), "habitat")
        .groupBy("habitat", "n_surveys", "n_with")
        .agg(F.count("*").alias("n_alike"))
        .withColumn("effort", F.explode(F.array_append(sample_sizes, n_surveys)))
        .groupBy("habitat", "effort", "n_surveys")
        .agg(
            F.sum(n_taxa_in_group).alias("n_taxa"),
            F.sum(n_taxa_in_group * detection_prob).alias("expected_taxa"),
            (F.sum(n_taxa_in_group) + n_undetected).alias("estimated_taxa"),
        )
    )


def _hypergeometric_zero_probability(
    n_successes: Column, n_draws: Column, n_total: Column
) -> Column:
    """Return the hypergeometric P(X = 0), using the product form with the fewest factors."""
    smaller = F.least(n_successes, n_draws)
    larger = F.greatest(n_successes, n_draws)
    product = F.aggregate(
        F.sequence(F.lit(0), smaller - 1),
        F.lit(1.0),
        lambda acc, i: acc * (n_total - larger - i) / (n_total - i),
    )
    is_negligible = (n_successes + n_draws > n_total) | (
        n_successes / n_total * n_draws > _NEGLIGIBLE_EXPONENT
    )
    return F.when(is_negligible, 0.0).otherwise(product)
