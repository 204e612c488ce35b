"""Predict habitats from plant lists using multinomial naive Bayes.

Training is an aggregation and prediction is a join. The model is stored as two tables, so it has
no size limit, and mislabelled surveys only dilute its counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.models.holdout import FIRST_TEST_YEAR, is_held_out
from vegloom.operators.surveys import plant_lists, survey_habitats, taxon_frequencies
from vegloom.sources.publishing import publishing
from vegloom.sources.tables import write_table

SMOOTHING = 0.1

# Logarithms are stored as fixed-point integers so that sums do not depend on row order.
_LOG_SCALE = 1_000_000


@dataclass(frozen=True)
class HabitatModel:
    """Naive Bayes habitat classifier.

    ``habitats`` holds each habitat's prior (``share``) and the smoothed log-probability of a taxon
    unseen in it (``per_taxon``). ``taxa`` holds the log-probability gain over that baseline
    (``evidence``) for each observed taxon and habitat pair.
    """

    habitats: DataFrame
    taxa: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "HabitatModel":
        """Fit the model on a DataFrame with ``habitat`` and ``taxa`` columns."""
        counts = stage(taxon_frequencies(training_df, "habitat"))
        vocab_size = counts.agg(F.count_distinct("taxon")).scalar()
        unseen_prob = SMOOTHING / (F.col("n_records") + SMOOTHING * vocab_size)
        prior = F.col("n_surveys") / training_df.agg(F.count("*")).scalar()
        habitats = (
            counts.groupBy("habitat", "n_surveys")
            .agg(F.sum("n_with").alias("n_records"))
            .select(
                "habitat",
                prior.alias("share"),
                _fixed_point_log(unseen_prob).alias("per_taxon"),
            )
        )
        evidence = _fixed_point_log(1 + F.col("n_with") / SMOOTHING).alias("evidence")
        return cls(habitats, counts.select("taxon", "habitat", evidence))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HabitatModel":
        """Load a saved model."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("habitats", "taxa"))
        )

    def save(self, folder: str) -> "HabitatModel":
        """Write the model to a new folder and return a model backed by the written tables."""
        habitats = write_table(self.habitats, folder, "habitats")
        return HabitatModel(habitats, write_table(self.taxa, folder, "taxa"))

    def predict(self, surveys: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` columns to a DataFrame with ``survey`` and ``taxa``.

        Candidates are the habitats in which at least one of the survey's taxa was seen in training.
        A survey with no candidates falls back to the most common habitat.
        """
        n_known = F.col("n_known")
        log_joint = (
            _fixed_point_log(F.col("share"))
            + n_known * F.col("per_taxon")
            + F.col("evidence")
        )
        # Taxa are not conditionally independent, so temper the scores to avoid overconfidence.
        score = (log_joint / _LOG_SCALE / F.sqrt(n_known)).alias("score")
        survey_window = Window.partitionBy("survey")
        predictions = (
            surveys.repartition(get_target_parallelism(surveys.sparkSession), "survey")
            .select("survey", F.explode("taxa").alias("taxon"))
            .join(self.taxa, "taxon", "left_semi")
            .withColumn("n_known", F.count("*").over(survey_window))
            .join(self.taxa, "taxon")
            .groupBy("survey", "n_known", "habitat")
            .agg(F.sum("evidence").alias("evidence"))
            .join(self.habitats, "habitat")
            .select("survey", "habitat", score)
            .withColumn("deficit", F.max("score").over(survey_window) - F.col("score"))
            .groupBy("survey")
            .agg(
                F.min(F.struct("deficit", "habitat"))["habitat"].alias("predicted"),
                (1 / F.sum(F.exp(-F.col("deficit")))).alias("confidence"),
            )
        )
        majority_class = self.habitats.agg(F.max(F.struct("share", "habitat"))).scalar()
        return surveys.join(predictions, "survey", "left").withColumns(
            {
                "predicted": F.coalesce("predicted", majority_class["habitat"]),
                "confidence": F.coalesce("confidence", majority_class["share"]),
            }
        )


def classify_habitats(
    observations: DataFrame,
    labels: DataFrame,
    folder: str,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Train on the older labelled surveys and predict a habitat for every survey.

    Publishes ``model``, ``predictions`` and the ``accuracy`` on labelled held-out surveys.
    """
    surveys = stage(
        plant_lists(observations)
        .join(survey_habitats(labels), "survey", "left")
        .withColumn("held_out", is_held_out(F.col("date"), first_test_year))
        .select("survey", "habitat", "held_out", "taxa")
    )
    training_df = surveys.where("habitat IS NOT NULL AND NOT held_out")
    with publishing(observations.sparkSession, folder) as output_dir:
        model = HabitatModel.fit(training_df).save(f"{output_dir}/model")
        predictions = write_table(
            model.predict(surveys).drop("taxa"), output_dir, "predictions"
        )
        write_table(_compute_holdout_accuracy(predictions), output_dir, "accuracy")
    return predictions


def _compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    is_correct = (F.col("predicted") == F.col("habitat")).cast("int")
    return predictions.where("habitat IS NOT NULL AND held_out").agg(
        F.count("*").alias("n_surveys"),
        F.avg(is_correct).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )


def _fixed_point_log(value: Column) -> Column:
    return F.rint(F.log(value) * _LOG_SCALE).cast("long")
