"""Per-survey diversity indices and indicator values, computed from taxon weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import weighted_mean
from vegloom.operators.surveys import taxon_weights
from vegloom.taxonomy.checklist import deduplicate_by_name

INDICATORS = ("light", "moisture", "reaction")


def survey_diversity(observations: DataFrame) -> DataFrame:
    """Compute richness, Shannon and inverse Simpson diversity, evenness and the dominant taxon.

    The indices are expressed as sums over the raw weights, which avoids a second pass to compute
    relative abundances.
    """
    weight = F.col("tenths")
    richness = F.count("*")
    total_weight = F.sum(weight).cast("double")
    entropy = F.log(total_weight) - F.sum(weight * F.log(weight)) / total_weight
    return (
        taxon_weights(observations)
        .groupBy("survey")
        .agg(
            richness.alias("richness"),
            F.when(richness > 1, entropy).otherwise(0.0).alias("shannon"),
            (total_weight * total_weight / F.sum(weight * weight)).alias(
                "inverse_simpson"
            ),
            F.when(richness > 1, entropy / F.log(richness)).alias("evenness"),
            F.min_by("taxon", F.struct(-weight, "taxon")).alias("dominant_taxon"),
        )
    )


def survey_indicator_values(observations: DataFrame, checklist: DataFrame) -> DataFrame:
    """Compute each survey's weighted mean light, moisture and soil reaction indicator values."""
    indicators_df = stage(
        deduplicate_by_name(checklist).select("taxon", "taxon_id", *INDICATORS)
    )
    means = (
        weighted_mean(F.col(name), F.col("tenths")).alias(name) for name in INDICATORS
    )
    return (
        taxon_weights(observations)
        .join(indicators_df, "taxon", "left")
        .groupBy("survey")
        .agg(
            F.count("*").alias("n_taxa"), F.count("taxon_id").alias("n_listed"), *means
        )
    )
