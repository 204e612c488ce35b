"""Resample sources to target weights using pivotal sampling (Deville and Tillé, 1998).

If a source's target is 1.4 times its size, each document gets one copy and a 40% chance of a
second. Independent draws would miss the target because of sampling variance. Instead, each step
redistributes expected word counts between two undecided documents until one is decided, preserving
their sum and, in expectation, each inclusion probability. Documents left undecided by individual
tasks are resolved in a tree reduction.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.llm.rows import (
    WORD_PATTERN,
    join_group_rows,
    row_key,
    stage_and_coalesce,
    text_or_empty,
)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin in code point order, null last."""
    order = [F.col("source").asc_nulls_last()]
    ranked = add_row_numbers(docs.select("source").distinct(), "rank", order, start=0)
    cycle_index = (F.col("rank") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, cycle))), cycle_index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, key)`` for every document.

    Sizes are word counts. The budget, ``budget_share`` of the total word count, is allocated to
    sources in proportion to ``weights``. A source without a positive weight gets nothing, and null
    is treated as a regular source. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. Each source ends within half a document of
    its target, because its last undecided document is rounded to the nearest whole copy.

    Sampling depends only on the seed and the input rows, not on partitioning or task retries. Null
    and empty texts get zero copies, and very long texts are never split. A tie in the final
    rounding includes the document. Duplicate rows (same id, text and source) are sampled together,
    even if the id is null. Other columns are ignored, regardless of their names. Empty input
    returns no rows.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = stage(
        docs.select(row_key(F.col("source")), "source", word_count.alias("size"))
    )
    source_targets = _compute_source_targets(
        doc_sizes, weights, budget_share, max_copies
    )
    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0)), F.lit(max_copies)
    )
    doc_rates = join_group_rows(doc_sizes, source_targets, "source", "key").withColumn(
        "rate", rate
    )

    n_leaves = F.ceil(F.col("n_rows") / fan_in)
    undecided = (
        doc_rates.where((F.col("size") > 0) & (F.col("rate") % 1 > 0))
        .groupBy(
            "key",
            "rate",
            F.pmod(F.xxhash64(F.lit(seed), "key"), n_leaves).alias("node"),
        )
        .agg(F.sum("size").cast("double").alias("words"))
        .select(
            "key",
            "node",
            "words",
            (F.col("rate") % 1 * F.col("words")).alias("expected"),
        )
    )
    max_leaves = source_targets.agg(F.max(n_leaves)).first()[0] or 1
    extra_copies = _reduce_tree(undecided, max_leaves, fan_in, seed).withColumn(
        "extra", F.lit(1)
    )
    copies = F.when(
        F.col("size") > 0, F.floor("rate") + F.coalesce("extra", F.lit(0))
    ).otherwise(0)
    return doc_rates.join(extra_copies, "key", "left").select(
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in ``plan``, preserving all columns."""
    copy_counts = stage(plan.where("copies > 0").select("key", "copies").distinct())
    keyed_docs = docs.select(row_key(F.col("source")), F.struct("*").alias("doc"))
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return keyed_docs.join(copy_counts, "key").select("doc", copy_index).select("doc.*")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Return ``(source, n_rows, source_size, target)``, allocating the budget by water-filling."""
    weight = F.greatest(F.nanvl(F.max("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stage_and_coalesce(
        doc_sizes.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.count("size").alias("n_rows"),
            F.sum("size").alias("source_size"),
            weight.alias("weight"),
        )
        .where("n_rows > 0")
    )
    cap = F.col("source_size") * max_copies
    # Sum as decimals so the result does not depend on task completion order.
    exact_weight = F.col("weight").cast("decimal(38, 18)")
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, exact_weight)).cast("double"),
        ).first()
        next_scale = (
            (budget_share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", F.least(F.col("weight") * scale, cap)
            ).drop("weight")
        scale = next_scale


def _reduce_tree(
    undecided: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys sampled for an extra copy.

    Each tree node passes at most one undecided row to its parent.
    """
    decided_by_level: list[DataFrame] = []
    is_undecided = (F.col("expected") > 0) & (F.col("expected") < F.col("words"))
    while True:
        key_hash = F.xxhash64(F.lit(seed), F.lit(len(decided_by_level)), "key")
        with_draws = undecided.withColumns(
            {
                "turn": F.xxhash64(key_hash),
                "draw": F.shiftrightunsigned(key_hash, 11) / 2**53,
            }
        )
        nodes = with_draws.groupBy("key.source", "node")
        rounded = stage_and_coalesce(nodes.applyInArrow(pair_off, undecided.schema))
        if n_leaves <= fan_in ** len(decided_by_level):
            combined = reduce(DataFrame.unionByName, decided_by_level, rounded)
            return combined.where(2 * F.col("expected") >= F.col("words")).select("key")
        decided_by_level.append(rounded.where(~is_undecided))
        undecided = rounded.where(is_undecided).withColumn(
            "node", F.floor(F.col("node") / fan_in)
        )


def pair_off(node: pa.Table) -> pa.Table:
    """Round ``expected`` to 0 or ``words`` in all rows but one, preserving its sum.

    The longest documents are paired first, so the remaining undecided one tends to be short.
    """
    node = node.sort_by([("words", "descending"), ("turn", "ascending")])
    words, expected, draws = (
        node[c].to_numpy().tolist() for c in ("words", "expected", "draw")
    )
    pivot = 0
    for i in range(1, len(words)):
        pair_sum = expected[pivot] + expected[i]
        upper = min(words[pivot], pair_sum)
        lower = max(pair_sum - words[i], 0.0)
        pivot_wins = draws[i] * (upper - lower) < expected[pivot] - lower
        winner, loser = (pivot, i) if pivot_wins else (i, pivot)
        expected[winner] = min(words[winner], pair_sum)
        expected[loser] = pair_sum - expected[winner]
        pivot = loser if expected[winner] == words[winner] else winner
    return node.select(["key", "node", "words"]).append_column("expected", [expected])
