"""Impute survey altitude from the recorded taxa using tolerance-weighted averaging.

Each taxon has an optimum and a tolerance: the mean and spread of the altitudes where it occurs. A
survey's estimate is the weighted mean of its taxa's optima, with higher weights for narrow
tolerances. Averaging twice shrinks estimates towards the mean, which a final deshrinking regression
corrects (ter Braak and van Dam, 1989).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import weighted_mean
from vegloom.models.holdout import FIRST_TEST_YEAR, is_held_out
from vegloom.operators.surveys import ALTITUDE_RANGE_M, plant_lists
from vegloom.sources.publishing import publishing
from vegloom.sources.tables import write_table

# Pseudo-count that shrinks each taxon towards the global mean and variance, limiting the influence
# of rare taxa.
_PRIOR_SURVEYS = 1
_MIN_VARIANCE = 1.0


def impute_altitudes(
    observations: DataFrame, folder: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on the older surveys with a known altitude and predict an altitude for every survey.

    Publishes ``predictions`` and the holdout ``error``, which includes a training-mean baseline.
    """
    surveys = stage(
        plant_lists(observations)
        .withColumn("held_out", is_held_out(F.col("date"), first_test_year))
        .withColumn("known", F.when(~F.col("held_out"), F.col("altitude")))
    )
    train_mean, train_variance = surveys.agg(F.avg("known"), F.var_pop("known")).first()
    if train_mean is None:
        estimates = surveys.withColumn("predicted", F.lit(None).cast("double"))
    else:
        estimates = _deshrink(
            _average_taxon_optima(surveys, train_mean, train_variance), train_mean
        )
    estimates = estimates.select("survey", "altitude", "held_out", "predicted")
    with publishing(observations.sparkSession, folder) as output_dir:
        predictions = write_table(estimates, output_dir, "predictions")
        write_table(
            _compute_holdout_error(predictions, train_mean), output_dir, "error"
        )
    return predictions


def _compute_holdout_error(
    predictions: DataFrame, train_mean: float | None
) -> DataFrame:
    return predictions.where("held_out").agg(
        F.count("altitude").alias("n_surveys"),
        F.avg(F.abs(F.col("altitude") - F.col("predicted"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("altitude") - F.lit(train_mean))).alias("baseline_error"),
    )


def _average_taxon_optima(
    surveys: DataFrame, train_mean: float, train_variance: float
) -> DataFrame:
    occurrences = surveys.withColumn("taxon", F.explode("taxa"))
    offset = F.col("known") - train_mean
    n_surveys = F.count("known") + _PRIOR_SURVEYS
    optimum = F.sum(offset) / n_surveys
    tolerance = (
        F.sum(offset * offset) + _PRIOR_SURVEYS * train_variance
    ) / n_surveys - optimum * optimum
    taxon_optima = stage(
        occurrences.where(F.isnotnull("known"))
        .groupBy("taxon")
        .agg(optimum.alias("optimum"), (1 / (tolerance + _MIN_VARIANCE)).alias("trust"))
    )
    estimate = F.coalesce(weighted_mean(F.col("optimum"), F.col("trust")), F.lit(0.0))
    return stage(
        occurrences.join(taxon_optima, "taxon", "left")
        .groupBy("survey", "altitude", "held_out", "known")
        .agg(estimate.alias("estimate"))
    )


def _deshrink(estimates: DataFrame, train_mean: float) -> DataFrame:
    estimate_mean, estimate_variance, covariance = (
        estimates.where(F.isnotnull("known"))
        .agg(F.avg("estimate"), F.var_pop("estimate"), F.covar_pop("estimate", "known"))
        .first()
    )
    fitted = train_mean + covariance / (estimate_variance + _MIN_VARIANCE) * (
        F.col("estimate") - estimate_mean
    )
    min_altitude, max_altitude = map(F.lit, ALTITUDE_RANGE_M)
    return estimates.withColumn(
        "predicted", F.round(F.greatest(min_altitude, F.least(max_altitude, fitted)), 1)
    )
