"""Model each common taxon's probability of presence as a function of altitude.

The model is a logistic regression on x and x², with x = altitude / 1000 - 1. Its sufficient
statistics are the count, Σx and Σx² of a taxon's occurrences, plus the number of surveys at each
altitude. Absences are therefore never materialised, and each taxon is fitted from a single row.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.operators.surveys import plant_lists

# Ridge penalties for b0, b1 and b2. They keep the fit finite for taxa with sharp altitude limits.
PENALTIES = np.array([0, 0.05, 0.05])

_MAX_ITERATIONS = 200
_FIT_COLUMNS = ["b0", "b1", "b2", "loss"]


def taxon_altitude_response(
    observations: DataFrame, min_surveys: int = 10
) -> DataFrame:
    """Fit a response curve for each taxon with at least ``min_surveys`` presences and absences each.

    ``optimum_m`` is the altitude at which the curve peaks, or null if it has no maximum.
    """
    surveys = stage(plant_lists(observations).select("altitude", "taxa").dropna())
    x = F.col("altitude") / 1000 - 1
    # Safe to collect: valid altitudes are whole metres in a fixed range, which bounds the row count.
    altitude_counts = surveys.groupBy(x.alias("x")).count().orderBy("x").toArrow()
    powers = np.vander(altitude_counts["x"].to_numpy(), 3, increasing=True)
    sizes = altitude_counts["count"].to_numpy()

    curves = (
        surveys.withColumn("taxon", F.explode("taxa"))
        .groupBy("taxon")
        .agg(
            F.count("*").alias("n_present"),
            F.sum(x).alias("sum_x"),
            F.sum(x * x).alias("sum_xx"),
        )
        .withColumn("n_absent", int(sizes.sum()) - F.col("n_present"))
        .where(F.least("n_present", "n_absent") >= min_surveys)
        .repartition(get_target_parallelism(observations.sparkSession), "taxon")
        .mapInPandas(
            partial(_fit_response_curves, powers=powers, sizes=sizes),
            "taxon string, n_present bigint, n_absent bigint, "
            "b0 double, b1 double, b2 double, loss double",
        )
    )
    optimum = 1000 * (1 - F.col("b1") / (2 * F.col("b2")))
    return curves.withColumn("optimum_m", F.when(F.col("b2") < 0, optimum))


def _fit_response_curves(
    batches: Iterator[pd.DataFrame], powers: np.ndarray, sizes: np.ndarray
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        moments = batch[["n_present", "sum_x", "sum_xx"]].to_numpy(float)
        fits = pd.DataFrame(
            [_fit_response_curve(row, powers, sizes) for row in moments],
            columns=_FIT_COLUMNS,
        )
        yield pd.concat([batch[["taxon", "n_present", "n_absent"]], fits], axis=1)


def _fit_response_curve(
    moments: np.ndarray, powers: np.ndarray, sizes: np.ndarray
) -> list[float]:
    """Minimise the strictly convex loss using Newton's method with step halving."""

    def compute_loss(beta: np.ndarray) -> float:
        return (
            sizes @ np.logaddexp(0, powers @ beta)
            - moments @ beta
            + PENALTIES @ beta**2
        )

    beta = np.array([np.log(moments[0] / (sizes.sum() - moments[0])), 0, 0])
    current_loss = compute_loss(beta)
    for _ in range(_MAX_ITERATIONS):
        prob = (1 + np.tanh(powers @ beta / 2)) / 2
        gradient = (sizes * prob) @ powers - moments + 2 * PENALTIES * beta
        hessian = (powers.T * (sizes * prob * (1 - prob))) @ powers + np.diag(
            2 * PENALTIES
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10 * current_loss:
            return [*beta, current_loss]
        while (trial_loss := compute_loss(beta - step)) > current_loss:
            step /= 2
        beta, current_loss = beta - step, trial_loss
    raise ArithmeticError(
        f"An elevation curve did not settle in {_MAX_ITERATIONS} steps"
    )
