"""Fuzzy matching of recorded plant names against the checklist by edit distance.

Each checklist name is split into ``max_distance + 1`` segments, so any name within the threshold
contains at least one segment unchanged at a nearby offset (Li et al., "Pass-Join", 2011). An
equi-join on segments therefore finds every match without a cross join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import tiled_join
from vegloom.distributed.staging import stage
from vegloom.functions.values import normalize_text
from vegloom.taxonomy.checklist import resolve_synonyms

_SPACE_CHARS = " \N{NO-BREAK SPACE}"
_SEGMENT_KEY = ["length", "part", "segment"]


def match_taxon_names(
    observations: DataFrame, checklist: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each recorded name with its best checklist match within ``max_distance`` edits.

    Distance ignores case and spacing. Candidates are ranked by exact match, then smallest
    distance, then lowest taxon id. ``match_kind`` is ``exact``, ``plain`` (equal after
    normalization), ``near`` or ``none`` (unmatched, with null match columns).
    """
    recorded_names = stage(
        observations.where(F.col("lb_nom").isNotNull())
        .groupBy(F.col("lb_nom").alias("taxon"))
        .agg(F.count("*").alias("n_rows"))
        .withColumn("typed", normalize_text(F.col("taxon"), _SPACE_CHARS))
    )
    checklist_names = checklist.select(
        "taxon_id",
        F.col("taxon_name").alias("matched_name"),
        normalize_text(F.col("taxon_name"), _SPACE_CHARS).alias("listed"),
    )
    probes = _generate_probe_segments(recorded_names, max_distance)
    segment_index = _build_segment_index(checklist_names, max_distance)
    candidates = tiled_join(probes, segment_index, _SEGMENT_KEY, ("taxon", "taxon_id"))
    is_inexact = (F.col("taxon") != F.col("matched_name")).alias("differs")
    best_matches = (
        candidates.withColumn(
            "distance", F.levenshtein("typed", "listed", max_distance)
        )
        .where(F.col("distance") >= 0)
        .groupBy("taxon")
        .agg(
            F.min(F.struct(is_inexact, "distance", "taxon_id", "matched_name")).alias(
                "best"
            )
        )
        .select("taxon", "best.*")
    )
    match_kind = (
        F.when(F.isnull("taxon_id"), "none")
        .when(~F.col("differs"), "exact")
        .when(F.col("distance") == 0, "plain")
        .otherwise("near")
    )
    return recorded_names.join(best_matches, "taxon", "left").select(
        "taxon",
        "n_rows",
        match_kind.alias("match_kind"),
        "taxon_id",
        "matched_name",
        "distance",
    )


def correct_names(
    observations: DataFrame, checklist: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Replace ``lb_nom`` in the observations with the accepted name of its best match.

    A name is left unchanged if it has no match or the match does not resolve to an accepted name.
    """
    corrections = stage(
        match_taxon_names(observations, checklist, max_distance)
        .join(resolve_synonyms(checklist), "taxon_id")
        .selectExpr("taxon AS lb_nom", "accepted_name")
    )
    return (
        observations.join(corrections, "lb_nom", "left")
        .withColumn("lb_nom", F.coalesce("accepted_name", "lb_nom"))
        .select(observations.columns)
    )


def _build_segment_index(checklist_names: DataFrame, max_distance: int) -> DataFrame:
    return (
        checklist_names.withColumn("length", F.length("listed"))
        .withColumn("part", _explode_range(F.lit(0), F.lit(max_distance)))
        .withColumn(
            "segment", _extract_segment(F.col("listed"), F.lit(0), max_distance)
        )
    )


def _generate_probe_segments(recorded_names: DataFrame, max_distance: int) -> DataFrame:
    """Generate the substrings of each recorded name that could equal a checklist name segment."""
    name_length = F.length("typed")
    shift = F.col("shift")
    # Lower bound on edit distance: edits before a segment account for its shift, and edits after
    # it account for the remaining length difference.
    min_edits = F.abs(shift) + F.abs(name_length - F.col("length") - shift)
    return (
        recorded_names.select("taxon", "typed")
        .withColumn(
            "length",
            _explode_range(name_length - max_distance, name_length + max_distance),
        )
        .withColumn("shift", _explode_range(F.lit(-max_distance), F.lit(max_distance)))
        .where(min_edits <= max_distance)
        .withColumn("part", _explode_range(F.lit(0), F.lit(max_distance)))
        .withColumn("segment", _extract_segment(F.col("typed"), shift, max_distance))
        .drop("shift")
    )


def _extract_segment(text: Column, shift: Column, max_distance: int) -> Column:
    def get_segment_offset(segment_number: Column) -> Column:
        return F.floor(F.col("length") * segment_number / (max_distance + 1)).cast(
            "int"
        )

    start = get_segment_offset(F.col("part"))
    end = get_segment_offset(F.col("part") + 1)
    return F.substring(text, start + shift + 1, end - start)


def _explode_range(start: Column, stop: Column) -> Column:
    return F.explode(F.sequence(start, stop))
