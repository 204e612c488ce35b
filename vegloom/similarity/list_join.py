"""An exact Jaccard similarity join on plant lists.

Each list is sorted by ascending taxon frequency. Two lists that meet the threshold must share
several taxa in their prefixes (prefix filtering; Wang, Li and Feng, 2012). There are few distinct
taxa, so even a rare one appears in many lists, and the join key is therefore a *combination* of
taxa. Candidate pairs are filtered with a 128-bit sketch (Sandes, Teodoro and Melo, 2020) before
exact verification. Neither filter produces false negatives.

A list has hundreds of join keys, so only the key prefixes (``stem``, the first two taxa) are
shuffled. Each task then expands its prefixes into full join keys.
"""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import TILED_JOIN_CONF, ensure_min_partitions, tiled_join
from vegloom.distributed.staging import stage
from vegloom.functions.values import single_bit_mask, floor_div
from vegloom.session import session_settings

# Approximate cap on join keys per list. Long lists use fewer taxa per key, so the key count stays
# near this limit or the list's length, whichever is larger.
KEYS_PER_LIST = 2000

_SKETCH_WORDS = ("low", "high")
_PREFIX_DEPTH = 2
# Target number of lists per task. A key prefix shared by more lists is split into tiles.
_LISTS_PER_TASK = 10_000


def find_similar_lists(
    lists: DataFrame, min_jaccard: float, depth: int | None = None
) -> DataFrame:
    """Return ``(a, b, n_shared, jaccard)`` for all pairs of lists that reach ``min_jaccard``.

    ``lists`` has ``(list_id, columns)`` rows. ``depth`` is the number of taxa per join key. It only
    affects performance, and by default grows with the number of lists to keep the keys selective.
    """
    threshold = Fraction(str(min_jaccard))
    if not 0 < threshold <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    n_lists = lists.count()
    depth = depth or max(2, round(math.log(n_lists + 1, 50)))
    sketched_df = ensure_min_partitions(lists).withColumns(
        {"size": F.size("columns"), **_build_sketch_words()}
    )
    size = F.col("size")

    # The overlap is at least t * size for the longer list, and 2t / (1 + t) * size for the shorter.
    longer_min_overlap = _ceil_fraction(size, threshold)
    candidate_depths = F.transform(
        F.sequence(longer_min_overlap, size),
        lambda n: _compute_key_depth(n, threshold, depth),
    )
    longer_df = sketched_df.withColumn(
        "depth", F.explode(F.array_distinct(candidate_depths))
    )
    shorter_df = sketched_df.withColumn(
        "depth", _compute_key_depth(size, threshold, depth)
    )
    joined_df = tiled_join(
        _generate_key_prefixes(
            shorter_df, _ceil_fraction(size, 2 * threshold / (1 + threshold)), "a"
        ),
        _generate_key_prefixes(longer_df, longer_min_overlap, "b"),
        ["stem"],
        ("a", "b"),
        tile_rows=_LISTS_PER_TASK,
        min_tasks=math.ceil(n_lists / _LISTS_PER_TASK),
        refine=("key", lambda prefixes_df: _generate_join_keys(prefixes_df, depth)),
    )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    hamming_distance = sum(
        F.bit_count(F.col(f"{w}_a").bitwiseXOR(F.col(f"{w}_b"))) for w in _SKETCH_WORDS
    )
    max_overlap = F.least(size_a, floor_div(size_a + size_b - hamming_distance, 2))
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (F.col("a") < F.col("b")))
    candidates_df = joined_df.where(
        is_ordered & _meets_jaccard_threshold(max_overlap, size_a + size_b, threshold)
    )
    with session_settings(lists.sparkSession, TILED_JOIN_CONF):
        return stage(
            _verify_candidate_pairs(
                candidates_df.select("a", "b").distinct(), lists, threshold
            )
        )


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    return (-floor_div(-size.cast("long") * share.numerator, share.denominator)).cast(
        "int"
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_sketch_words() -> dict[str, Column]:
    """Build the two 64-bit words of a list's XOR sketch.

    Each taxon flips one bit, so the Hamming distance between two sketches is a lower bound on the
    size of the symmetric difference of their lists.
    """

    def build_word(index: int) -> Column:
        word_columns = F.filter(
            "columns", lambda column: column % len(_SKETCH_WORDS) == index
        )
        masks = F.transform(
            word_columns,
            lambda column: single_bit_mask(floor_div(column, len(_SKETCH_WORDS))),
        )
        return F.aggregate(
            masks, F.lit(0).cast("long"), lambda acc, mask: acc.bitwiseXOR(mask)
        )

    return {name: build_word(index) for index, name in enumerate(_SKETCH_WORDS)}


def _compute_key_depth(
    shorter_size: Column, threshold: Fraction, max_depth: int
) -> Column:
    """Return the number of taxa per join key for a pair, given the size of its shorter list."""
    depth = F.lit(1)
    for candidate_depth in range(2, max_depth + 1):
        max_slack = next(
            n
            for n in count()
            if math.comb(n + 1 + candidate_depth, candidate_depth) > KEYS_PER_LIST
        )
        depth = F.when(
            shorter_size * float(1 / threshold - 1) <= max_slack, candidate_depth
        ).otherwise(depth)
    return F.least(depth, _ceil_fraction(shorter_size, threshold))


def _generate_key_prefixes(
    lists: DataFrame, min_overlap: Column, side: str
) -> DataFrame:
    """Return one row per list and key prefix, keeping only the ``columns`` that can extend it."""
    initial_state = {
        "slack": F.col("size") - min_overlap,
        "at": F.lit(0),
        "key": F.lit(0).cast("long"),
    }
    return _extend_keys(
        lists.withColumns(initial_state), range(1, _PREFIX_DEPTH + 1)
    ).selectExpr(
        "key AS stem",
        f"list_id AS {side}",
        *(f"{name} AS {name}_{side}" for name in ("size", *_SKETCH_WORDS)),
        "depth",
        "slack - (at - 1) AS slack",
        f"slice(columns, at, if(depth > {_PREFIX_DEPTH}, slack + depth - at + 1, 1)) AS columns",
    )


def _generate_join_keys(prefixes_df: DataFrame, max_depth: int) -> DataFrame:
    """Return one row per combination of ``depth`` taxa that could be a pair's first shared taxa."""
    initial_df = prefixes_df.withColumns({"at": F.lit(1), "key": F.xxhash64("stem")})
    keyed_df = _extend_keys(initial_df, range(_PREFIX_DEPTH + 1, max_depth + 1))
    return keyed_df.drop("depth", "slack", "columns", "at")


def _extend_keys(keyed_df: DataFrame, steps: range) -> DataFrame:
    """Hash one more taxon into each ``key`` per step, emitting a row for every possible choice."""
    for step in steps:
        is_within_depth = F.col("depth") >= step
        positions = F.sequence(F.col("at") + 1, F.col("slack") + step)
        keyed_df = keyed_df.withColumn(
            "at", F.explode(F.when(is_within_depth, positions).otherwise(F.array("at")))
        )
        keyed_df = keyed_df.withColumn(
            "key", F.xxhash64("key", F.element_at("columns", F.col("at")))
        )
    return keyed_df


def _verify_candidate_pairs(
    pairs_df: DataFrame, lists: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            lists.select("list_id", "columns").toDF(side, f"columns_{side}"), side
        )
    n_shared = F.col("n_shared")
    total_size = F.size("columns_a") + F.size("columns_b")
    intersection_size = F.size(F.array_intersect("columns_a", "columns_b")).cast("long")
    return (
        pairs_df.withColumn("n_shared", intersection_size)
        .where(_meets_jaccard_threshold(n_shared, total_size, threshold))
        .select(
            "a", "b", n_shared, (n_shared / (total_size - n_shared)).alias("jaccard")
        )
    )
