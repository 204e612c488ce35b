"""Per-survey inputs for the analyses: taxa, date, altitude, habitat and location.

Taxa are deduplicated before the shuffle by survey, so even for a skewed survey number the data
sent to one task is bounded by the number of distinct taxa.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.functions.abundance import weight_tenths
from vegloom.functions.values import floor_div
from vegloom.operators.records import cell_records, first_observation

ALTITUDE_RANGE_M = (0, 5000)
SQUARE_SIZE_M = 10_000

_MAX_SPLITS_PER_SURVEY = 256


def first_non_null(value_col: str, order_col: str = "src_seq") -> Column:
    """Return an aggregate that selects the non-null ``value_col`` with the lowest ``order_col``."""
    return F.min_by(value_col, _seq_if_not_null(value_col, order_col))


def presences(observations: DataFrame) -> DataFrame:
    """Return one row per ``survey`` and ``taxon``, with its ``first_seq`` and ``last_seq``."""
    return (
        cell_records(observations)
        .groupBy("survey", "taxon")
        .agg(F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq"))
    )


def plant_lists(observations: DataFrame) -> DataFrame:
    """Return ``survey``, sorted ``taxa``, ``date`` and ``altitude`` for each survey that has taxa.

    The date is the survey's first non-null ``date_min``, and the altitude is its first in-range
    ``altitude_min``. Rows without a taxon contribute to both. Spark prunes either column if unused.
    """
    altitude = F.col("altitude_min")
    survey_rows = observations.where(F.col("numero_releve").isNotNull()).select(
        "src_seq",
        F.col("numero_releve").alias("survey"),
        F.col("lb_nom").alias("taxon"),
        F.col("date_min").alias("date"),
        F.when(altitude.between(*ALTITUDE_RANGE_M), altitude).alias("altitude"),
    )
    attributes = ("date", "altitude")
    # Salting by input partition keeps a typical survey in one group and splits skewed survey numbers.
    salt = F.pmod(F.spark_partition_id(), F.lit(_MAX_SPLITS_PER_SURVEY)).alias("salt")
    salted_groups = survey_rows.select("*", salt).groupBy("survey", "salt")
    return (
        salted_groups.agg(
            F.collect_set("taxon").alias("taxa"),
            *(first_non_null(name).alias(name) for name in attributes),
            *(
                F.min(_seq_if_not_null(name, "src_seq")).alias(f"{name}_seq")
                for name in attributes
            ),
        )
        .groupBy("survey")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("taxa")))).alias(
                "taxa"
            ),
            *(F.min_by(name, f"{name}_seq").alias(name) for name in attributes),
        )
        .where(F.size("taxa") > 0)
    )


def taxon_frequencies(survey_taxa: DataFrame, group_col: str) -> DataFrame:
    """Count the surveys containing each ``taxon`` (``n_with``) out of ``n_surveys``, per group.

    A null sentinel appended to every ``taxa`` array counts the group's surveys in the same pass.
    Window partition size is bounded by the number of distinct taxa.
    """
    return (
        survey_taxa.selectExpr(group_col, "explode(array_append(taxa, NULL)) AS taxon")
        .groupBy(group_col, "taxon")
        .agg(F.count("*").alias("n_with"))
        .withColumn("n_surveys", F.max("n_with").over(Window.partitionBy(group_col)))
        .where(F.isnotnull("taxon"))
    )


def taxon_weights(observations: DataFrame) -> DataFrame:
    """Return each taxon's weight per survey in ``tenths``, from its highest cover across strata.

    The result is partitioned by survey, so per-survey aggregations need no further shuffle.
    """
    tenths = weight_tenths(F.col("protocol"), F.col("abundance"))
    return (
        first_observation(cell_records(observations).withColumn("tenths", tenths))
        .where(F.col("tenths").isNotNull())
        .repartition("survey")
        .groupBy("survey", "taxon")
        .agg(F.max("tenths").alias("tenths"))
    )


def survey_habitats(labels: DataFrame) -> DataFrame:
    """Return each survey's ``habitat`` from its latest expert label."""
    return labels.groupBy(F.col("numero_releve").alias("survey")).agg(
        F.max_by("habitat_code", "label_id").alias("habitat")
    )


def labelled_lists(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``survey``, ``habitat`` and ``taxa`` for the surveys with both a label and taxa."""
    labelled_surveys = plant_lists(observations).join(survey_habitats(labels), "survey")
    return labelled_surveys.select("survey", "habitat", "taxa")


def survey_points(
    locations: DataFrame, square_size_m: int = SQUARE_SIZE_M
) -> DataFrame:
    """Return each survey's latest complete ``x``, ``y`` coordinates and their grid square."""
    points = (
        locations.dropna(subset=["numero_releve", "x_m", "y_m"])
        .groupBy(F.col("numero_releve").alias("survey"))
        .agg(
            *(
                F.max_by(f"{axis}_m", "location_id").cast("long").alias(axis)
                for axis in "xy"
            )
        )
    )
    return points.withColumns(
        {
            f"square_{axis}": floor_div(F.col(axis), square_size_m).cast("int")
            for axis in "xy"
        }
    )


def survey_plots(locations: DataFrame) -> DataFrame:
    """Return each survey's permanent plot, taken from its latest non-null ``plot_code``."""
    return (
        locations.dropna(subset=["numero_releve", "plot_code"])
        .groupBy(F.col("numero_releve").alias("survey"))
        .agg(F.max_by("plot_code", "location_id").alias("plot_code"))
    )


def _seq_if_not_null(value_col: str, order_col: str) -> Column:
    return F.when(F.col(value_col).isNotNull(), F.col(order_col))
