"""Compute the share of variance in plant composition explained by each site attribute.

Each survey's presence vector has unit L2 norm, so all sums of squares can be derived from per-taxon
sums. Pairwise survey distances and absences are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import literal_array
from vegloom.operators.surveys import ALTITUDE_RANGE_M, first_non_null, plant_lists

CATEGORICAL_ATTRIBUTES = ("exposition", "roche_mere", "topographie", "type_humus")
# Numeric attributes and their plausible ranges.
NUMERIC_ATTRIBUTE_RANGES = {"altitude_min": ALTITUDE_RANGE_M, "pente": (0, 90)}


def site_attribute_effects(observations: DataFrame) -> DataFrame:
    """Return R-squared (``explained``) and adjusted R-squared (``adjusted``) for each attribute.

    Categorical attributes are fitted with group means and numeric ones with linear regression.
    Both metrics are null if there are too few distinct values or surveys, or if all surveys have
    the same taxa.
    """
    attributes_df = stage(_unpivot_site_attributes(observations))
    attribute_stats_df = stage(
        attributes_df.groupBy("attribute").agg(
            F.count("*").alias("n_surveys"),
            F.count_distinct(F.struct("level", "x")).alias("n_values"),
            F.avg("x").alias("mean_x"),
            (F.var_pop("x") * F.count("x")).alias("spread_x"),
            (F.min(F.xxhash64("taxa")) != F.max(F.xxhash64("taxa"))).alias("varies"),
        )
    )
    taxon_weight = 1 / F.sqrt(F.size("taxa"))
    taxon_sums_df = stage(
        attributes_df.join(attribute_stats_df, "attribute")
        .withColumns(
            {
                "height": taxon_weight,
                "moment": taxon_weight * (F.col("x") - F.col("mean_x")),
            }
        )
        .withColumn("taxon", F.explode("taxa"))
        .groupBy("attribute", "level", "taxon")
        .agg(F.sum("height").alias("height"), F.sum("moment").alias("moment"))
    )
    sum_squares_df = (
        taxon_sums_df.join(
            stage(attributes_df.groupBy("attribute", "level").count()),
            ["attribute", "level"],
        )
        .groupBy("attribute", "taxon")
        .agg(
            (F.sum("height") ** 2).alias("overall"),
            F.sum(F.col("height") ** 2 / F.col("count")).alias("by_level"),
            (F.sum("moment") ** 2).alias("by_line"),
        )
        .groupBy("attribute")
        .agg(*(F.sum(name).alias(name) for name in ("overall", "by_level", "by_line")))
    )

    n = F.col("n_surveys")
    is_numeric = F.col("attribute").isin(*NUMERIC_ATTRIBUTE_RANGES)
    ss_mean = F.col("overall") / n
    ss_model = F.when(is_numeric, F.col("by_line") / F.col("spread_x")).otherwise(
        F.col("by_level") - ss_mean
    )
    n_parameters = F.when(is_numeric, 2).otherwise(F.col("n_values"))
    is_defined = F.col("varies") & (F.col("n_values") >= 2) & (n > n_parameters)
    r_squared = ss_model / (n - ss_mean)
    adjusted_r_squared = 1 - (1 - r_squared) * (n - 1) / (n - n_parameters)
    attribute_names = F.explode(
        literal_array([*CATEGORICAL_ATTRIBUTES, *NUMERIC_ATTRIBUTE_RANGES])
    ).alias("attribute")
    return (
        observations.sparkSession.range(1)
        .select(attribute_names)
        .join(attribute_stats_df.join(sum_squares_df, "attribute"), "attribute", "left")
        .fillna(0, ["n_surveys", "n_values"])
        .select(
            "attribute",
            "n_surveys",
            "n_values",
            F.when(is_defined, r_squared).alias("explained"),
            F.when(is_defined, adjusted_r_squared).alias("adjusted"),
        )
    )


def _unpivot_site_attributes(observations: DataFrame) -> DataFrame:
    """Return one row per survey and non-null ``attribute``, with the survey's ``taxa``.

    Categorical values are stored in ``level`` and numeric values in ``x``.
    """

    def build_attribute_struct(name: str, level: Column, x: Column) -> Column:
        value = F.struct(
            F.lit(name).alias("attribute"), level.alias("level"), x.alias("x")
        )
        return F.when(F.isnotnull(name), value)

    range_checked_cols = {
        name: F.when(F.col(name).between(*bounds), F.col(name).cast("double"))
        for name, bounds in NUMERIC_ATTRIBUTE_RANGES.items()
    }
    attribute_structs = [
        *(
            build_attribute_struct(name, F.col(name), F.lit(None).cast("double"))
            for name in CATEGORICAL_ATTRIBUTES
        ),
        *(
            build_attribute_struct(name, F.lit(""), F.col(name))
            for name in NUMERIC_ATTRIBUTE_RANGES
        ),
    ]
    return (
        observations.withColumns(range_checked_cols)
        .groupBy(F.col("numero_releve").alias("survey"))
        .agg(
            *(
                first_non_null(name).alias(name)
                for name in (*CATEGORICAL_ATTRIBUTES, *NUMERIC_ATTRIBUTE_RANGES)
            )
        )
        .join(plant_lists(observations), "survey")
        .select("taxa", F.inline(F.array_compact(F.array(*attribute_structs))))
    )
