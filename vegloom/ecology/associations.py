"""Taxon co-occurrence and frequent itemset mining."""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.skew import get_target_parallelism, tiled_join
from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import Block, PresenceMatrix, build_presence_matrix
from vegloom.operators.surveys import presences

# Number of surveys a task buffers before emitting partial co-occurrence counts.
_SURVEYS_PER_PRODUCT = 250_000
# Number of 64-bit words in a taxon's bitmap for one block of surveys.
_WORDS_PER_BLOCK = 16
# Approximate limits per task: candidate itemsets to count, and bitmap blocks in its survey stripe.
_CANDIDATES_PER_TASK = 1_000_000
_BLOCKS_PER_STRIPE = 256
# Number of bitmap words per batch of candidates, sized to fit in the CPU cache.
_WORDS_PER_BATCH = 2**16


def count_cooccurrences(matrix: PresenceMatrix) -> DataFrame:
    """Count the shared surveys ``n_both`` for each pair of co-occurring columns ``a`` < ``b``.

    This is the sparse product X'X. Each task multiplies its own rows, so only partial sums are
    shuffled and the pairs within a survey are never exploded into rows.
    """
    partials_df = matrix.rows.select("columns").mapInArrow(
        _compute_partial_products, "a int, b int, n_both bigint"
    )
    return partials_df.groupBy("a", "b").agg(F.sum("n_both").alias("n_both"))


def taxon_cooccurrence(observations: DataFrame, min_surveys: int = 5) -> DataFrame:
    """Compute Jaccard index and lift for taxon pairs sharing at least ``min_surveys`` surveys."""
    matrix = build_presence_matrix(presences(observations))
    pairs_df = count_cooccurrences(matrix).where(F.col("n_both") >= min_surveys)
    for side in ("a", "b"):
        taxon_info = F.struct("taxon", "n_surveys").alias(f"named_{side}")
        pairs_df = pairs_df.join(
            matrix.taxa.select(F.col("column").alias(side), taxon_info), side
        )
    first = F.least("named_a", "named_b")
    second = F.greatest("named_a", "named_b")
    n_both = F.col("n_both")
    n_a = first["n_surveys"]
    n_b = second["n_surveys"]
    n_surveys = matrix.rows.agg(F.count("*")).scalar()
    return pairs_df.select(
        first["taxon"].alias("taxon_a"),
        second["taxon"].alias("taxon_b"),
        n_both,
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        ((n_both / n_a) * (n_surveys / n_b)).alias("lift"),
    )


def frequent_taxon_sets(
    observations: DataFrame,
    min_support: float = 0.01,
    min_surveys: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two to ``max_size`` taxa that meet ``min_support`` and ``min_surveys``.

    Uses Apriori (Agrawal and Srikant, 1994), growing itemsets by one taxon per level. Support is
    counted on survey bitmaps, so common and rare taxa cost the same and do not cause skew.
    """
    presence_df = stage(presences(observations).select("survey", "taxon"))
    n_surveys = presence_df.select("survey").distinct().count()
    min_count = max(min_surveys, math.ceil(Fraction(str(min_support)) * n_surveys))
    matrix = build_presence_matrix(presence_df, min_count)
    pairs_df = stage(count_cooccurrences(matrix).where(F.col("n_both") >= min_count))
    frequent_df = level_df = pairs_df.selectExpr(
        "array(a, b) AS columns", "n_both AS n_surveys"
    )
    n_stripes = max(
        math.ceil(n_surveys / (64 * _WORDS_PER_BLOCK * _BLOCKS_PER_STRIPE)), 1
    )
    bitmaps = _build_survey_bitmaps(matrix)
    for size in range(3, max_size + 1):
        counts_df = _count_itemset_support(
            bitmaps, stage(_generate_candidates(level_df, pairs_df, size)), n_stripes
        )
        level_df = stage(counts_df.where(F.col("n_surveys") >= min_count))
        frequent_df = frequent_df.union(level_df)
    return (
        frequent_df.withColumn("column", F.explode("columns"))
        .join(matrix.taxa.select("column", "taxon"), "column")
        .groupBy("columns", "n_surveys")
        .agg(F.array_join(F.sort_array(F.collect_list("taxon")), "|").alias("taxa"))
        .select(
            "taxa",
            F.size("columns").alias("set_size"),
            "n_surveys",
            (F.col("n_surveys") / n_surveys).alias("support"),
        )
    )


def _generate_candidates(
    itemsets_df: DataFrame, pairs_df: DataFrame, size: int
) -> DataFrame:
    """Merge frequent itemsets that share a prefix and whose last taxa form a frequent pair."""
    split_df = itemsets_df.select(
        F.slice("columns", 1, size - 2), F.element_at("columns", -1)
    )
    return (
        tiled_join(
            split_df.toDF("shared", "a"),
            split_df.toDF("shared", "b"),
            ["shared"],
            ("a", "b"),
        )
        .where("a < b")
        .join(pairs_df, ["a", "b"], "left_semi")
        .select(F.concat("shared", F.array("a", "b")).alias("columns"))
    )


def _build_survey_bitmaps(matrix: PresenceMatrix) -> DataFrame:
    """Build presence bitmaps as ``(block, column, bits)`` rows, with one bit per survey."""
    entries_df = add_row_numbers(matrix.rows, "place", ["row_id"], start=0).selectExpr(
        f"place DIV {64 * _WORDS_PER_BLOCK} AS block",
        f"(place DIV 64) % {_WORDS_PER_BLOCK} AS word",
        "shiftleft(1L, int(place % 64)) AS bit",
        "explode(columns) AS column",
    )
    words = (
        F.expr(f"bit_or(if(word = {word}, bit, 0L))")
        for word in range(_WORDS_PER_BLOCK)
    )
    return stage(
        entries_df.groupBy("block", "column").agg(F.array(*words).alias("bits"))
    )


def _count_itemset_support(
    bitmaps: DataFrame, candidates: DataFrame, n_stripes: int
) -> DataFrame:
    """Count the surveys containing each candidate itemset by intersecting its taxa's bitmaps.

    Each task cogroups the bitmaps for one stripe of surveys with one chunk of candidates and
    returns only counts. Bitmaps are never joined onto candidate rows.
    """
    spark = bitmaps.sparkSession
    tile_keys = ["stripe", "chunk"]
    n_chunks = max(
        math.ceil(candidates.count() / _CANDIDATES_PER_TASK),
        math.ceil(spark.sparkContext.defaultParallelism / n_stripes),
    )

    def group_by_tile(df: DataFrame, stripe_expr: str, chunk_expr: str) -> GroupedData:
        tiled_df = df.selectExpr(
            "*", f"{stripe_expr} AS stripe", f"{chunk_expr} AS chunk"
        )
        # Set the partition count explicitly: tiles are small in bytes but expensive to compute.
        return tiled_df.repartition(get_target_parallelism(spark), *tile_keys).groupBy(
            tile_keys
        )

    bitmap_tiles = group_by_tile(
        bitmaps, f"block % {n_stripes}", f"explode(sequence(0L, {n_chunks - 1}))"
    )
    chunk_hash_expr = f"pmod(xxhash64(columns), {n_chunks})"
    candidate_tiles = group_by_tile(
        candidates, f"explode(sequence(0L, {n_stripes - 1}))", chunk_hash_expr
    )
    counts_df = bitmap_tiles.cogroup(candidate_tiles).applyInArrow(
        _count_tile_support, "columns array<int>, n bigint"
    )
    return counts_df.groupBy("columns").agg(F.sum("n").alias("n_surveys"))


def _count_tile_support(bitmaps: pa.Table, candidates: pa.Table) -> pa.Table:
    itemsets = candidates["columns"].combine_chunks()
    counts = np.zeros(len(candidates), np.int64)
    if len(bitmaps) and len(itemsets):
        items = itemsets.flatten().to_numpy().reshape(len(itemsets), -1)
        column_indices = bitmaps["column"].to_numpy()
        block_ids, block_indices = np.unique_inverse(bitmaps["block"].to_numpy())
        n_columns = max(items.max(), column_indices.max()) + 1
        words = np.zeros((n_columns, len(block_ids), _WORDS_PER_BLOCK), np.uint64)
        bits = bitmaps["bits"].combine_chunks().flatten().to_numpy().view(np.uint64)
        words[column_indices, block_indices] = bits.reshape(-1, _WORDS_PER_BLOCK)
        batch_size = max(_WORDS_PER_BATCH // words[0].size, 1)
        for start in range(0, len(itemsets), batch_size):
            intersection = np.bitwise_and.reduce(
                words[items[start : start + batch_size].T]
            )
            counts[start : start + batch_size] = np.bitwise_count(intersection).sum(
                axis=(1, 2)
            )
    return pa.table({"columns": itemsets, "n": counts}).filter(counts > 0)


def _compute_partial_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.Array] = []
    for batch in batches:
        buffer.append(batch["columns"])
        if sum(map(len, buffer)) >= _SURVEYS_PER_PRODUCT:
            yield from _iter_product_rows(Block.of(pa.concat_arrays(buffer)))
            buffer = []
    if buffer:
        yield from _iter_product_rows(Block.of(pa.concat_arrays(buffer)))


def _iter_product_rows(block: Block) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of a block's X'X row by row, using memory linear in block size."""
    for column, rows in block.rows_by_column().items():
        cooccurring = block.columns_of(rows)
        other_columns, counts = np.unique(
            cooccurring[cooccurring > column], return_counts=True
        )
        yield pa.record_batch(
            {
                "a": np.full_like(other_columns, column),
                "b": other_columns,
                "n_both": counts,
            }
        )
