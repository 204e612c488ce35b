"""Traverse the checklist's synonym and parent links.

Chains can have any length, contain cycles or end in a dangling id. Traversal uses pointer jumping,
so the number of joins is logarithmic in the length of the longest chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators.records import cell_records
from vegloom.operators.surveys import plant_lists, presences

# Factor by which the maximum path length grows in each iteration.
_STRIDE_FACTOR = 6


def deduplicate_by_name(checklist: DataFrame) -> DataFrame:
    """Keep the entry with the lowest ``taxon_id`` per name, renaming ``taxon_name`` to ``taxon``."""
    value_columns = [name for name in checklist.columns if name != "taxon_name"]
    return checklist.groupBy(F.col("taxon_name").alias("taxon")).agg(
        *(F.min_by(name, "taxon_id").alias(name) for name in value_columns)
    )


def resolve_link_paths(checklist: DataFrame, link_col: str) -> DataFrame:
    """Follow ``link_col`` from each ``taxon_id`` and return the ``path`` of distinct ids visited.

    Each path starts with the taxon itself. ``next`` is null if the chain terminates, and non-null
    if it reaches a cycle or an unknown id.
    """
    paths = checklist.selectExpr(
        "taxon_id", "array(taxon_id) AS path", f"{link_col} AS next"
    )
    stride = 1
    while True:
        jump_table = paths.toDF("next", "further", "beyond")
        for _ in range(_STRIDE_FACTOR - 1):
            paths = paths.join(jump_table, "next", "left").selectExpr(
                "taxon_id",
                "if(further IS NULL, path, array_union(path, further)) AS path",
                "if(further IS NULL, next, beyond) AS next",
            )
        paths = stage(paths)
        stride = stride * _STRIDE_FACTOR
        if paths.where(F.size("path") == stride).isEmpty():
            return paths


def resolve_synonyms(checklist: DataFrame) -> DataFrame:
    """Return ``accepted_id``, ``accepted_name`` and ``hops`` for each resolvable ``taxon_id``."""
    accepted_names = checklist.selectExpr(
        "taxon_id AS accepted_id", "taxon_name AS accepted_name"
    )
    return (
        resolve_link_paths(checklist, "synonym_of")
        .where(F.isnull("next"))
        .selectExpr(
            "taxon_id", "element_at(path, -1) AS accepted_id", "size(path) - 1 AS hops"
        )
        .join(accepted_names, "accepted_id")
    )


def accepted_name_lists(observations: DataFrame, checklist: DataFrame) -> DataFrame:
    """Return each survey's taxa under their accepted names, merging synonyms.

    Unresolved names are kept unchanged, with null ``accepted_id`` and ``max_hops``.
    """
    name_lookup = stage(
        deduplicate_by_name(checklist)
        .join(resolve_synonyms(checklist), "taxon_id")
        .select("taxon", "accepted_id", "accepted_name", "hops")
    )
    return (
        presences(observations)
        .join(name_lookup, "taxon", "left")
        .groupBy(
            "survey", F.coalesce("accepted_name", "taxon").alias("taxon"), "accepted_id"
        )
        .agg(
            F.min("first_seq").alias("first_seq"),
            F.count("*").alias("n_names"),
            F.max("hops").alias("max_hops"),
        )
        .select("first_seq", "survey", "taxon", "accepted_id", "n_names", "max_hops")
    )


def taxonomy_survey_counts(observations: DataFrame, checklist: DataFrame) -> DataFrame:
    """Count distinct recorded names and surveys per checklist entry, including its descendants."""
    lineages = resolve_link_paths(checklist, "parent_id")
    paths = stage(
        deduplicate_by_name(checklist)
        .join(lineages, "taxon_id")
        .select("taxon", "path")
    )
    recorded_taxa = cell_records(observations).select("taxon").distinct()
    # Deduplicate path ids per survey first, so each task needs only one counter per checklist entry.
    survey_paths = (
        plant_lists(observations)
        .select("survey", F.explode("taxa").alias("taxon"))
        .join(paths, "taxon")
        .groupBy("survey")
        .agg(F.array_distinct(F.flatten(F.collect_list("path"))).alias("path"))
    )

    def count_by_taxon(df: DataFrame, count_col: str) -> DataFrame:
        grouped = df.select(F.explode("path").alias("taxon_id")).groupBy("taxon_id")
        return grouped.agg(F.count("*").alias(count_col))

    name_counts = count_by_taxon(recorded_taxa.join(paths, "taxon"), "n_names")
    survey_counts = count_by_taxon(survey_paths, "n_surveys")
    return (
        checklist.select("taxon_id", "taxon_name", "taxon_rank")
        .join(
            lineages.selectExpr("taxon_id", "size(path) - 1 AS n_ancestors"), "taxon_id"
        )
        .join(name_counts, "taxon_id", "left")
        .join(survey_counts, "taxon_id", "left")
        .fillna(0, ["n_names", "n_surveys"])
    )
