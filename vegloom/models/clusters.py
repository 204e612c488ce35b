"""Cluster surveys into vegetation types using k-means on L2-normalised presence vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import check_model_size, get_max_taxa
from vegloom.operators.surveys import plant_lists

MAX_ITERATIONS = 1000


def vegetation_clusters(
    observations: DataFrame, n_clusters: int = 20, seed: int = 0
) -> DataFrame:
    """Return each survey's ``cluster`` and its ``distance`` from the cluster centroid.

    A survey's feature vector is 1 / sqrt(n_taxa) for each taxon present, so surveys have equal
    weight regardless of species richness and distances reflect composition only.
    """
    surveys = plant_lists(observations).select("survey", "taxa")
    surveys = surveys.repartition(
        get_target_parallelism(observations.sparkSession), "survey"
    )
    assignments = _assign_clusters(
        stage(surveys.sortWithinPartitions("survey")), n_clusters, seed
    )
    return _with_centroid_distances(
        assignments.withColumn("n_taxa", F.size("taxa").cast("long"))
    )


def _assign_clusters(surveys: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    if surveys.isEmpty():
        return surveys.withColumn("cluster", F.lit(0))
    # A vocabulary that reaches this cap fails the size check, so taxa are never silently dropped.
    vocab_cap = get_max_taxa(surveys.sparkSession, n_clusters) + 1
    vectorizer = CountVectorizer(
        inputCol="taxa", outputCol="has", vocabSize=vocab_cap
    ).fit(surveys)
    check_model_size(surveys.sparkSession, len(vectorizer.vocabulary), n_clusters)
    features = Normalizer(inputCol="has", outputCol="features").transform(
        vectorizer.transform(surveys)
    )
    kmeans = KMeans(k=n_clusters, maxIter=MAX_ITERATIONS, tol=0.01, seed=seed)
    model = kmeans.setPredictionCol("cluster").fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The clusters did not settle in {MAX_ITERATIONS} iterations"
        )
    return stage(model.transform(features).select(*surveys.columns, "cluster"))


def _with_centroid_distances(assignments: DataFrame) -> DataFrame:
    """Compute each survey's distance from its cluster centroid.

    Centroids are recomputed from the final assignments because the fitted k-means centres only
    approximate them.
    """
    entries = assignments.withColumns(
        {"taxon": F.explode("taxa"), "height": 1 / F.sqrt("n_taxa")}
    )
    centroids = stage(
        entries.groupBy("cluster", "taxon")
        .agg(F.sum("height").alias("total"))
        .join(assignments.groupBy("cluster").count(), "cluster")
        .select("cluster", "taxon", (F.col("total") / F.col("count")).alias("mean"))
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("norm")
    )
    squared_distance = F.greatest(1 - 2 * F.col("dot") + F.col("norm"), F.lit(0.0))
    return (
        entries.join(centroids, ["cluster", "taxon"])
        .groupBy("survey", "n_taxa", "cluster")
        .agg(F.sum(F.col("height") * F.col("mean")).alias("dot"))
        .join(squared_norms, "cluster")
        .select(
            "survey", "n_taxa", "cluster", F.sqrt(squared_distance).alias("distance")
        )
    )
