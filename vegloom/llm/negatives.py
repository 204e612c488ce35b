"""Mine hard negatives for contrastive training using similarity joins with decreasing thresholds.

Finding an anchor's positives, and the negatives for each positive, are both top-k searches within a
score range, called a *window*. The first join searches only the top of each window, where the norm
bounds of ``NormIndex`` prune most candidates. Windows with fewer than k matches are searched again
with a lower threshold. The last join reaches the window's lower bound, so the result is exact.

Rows are packed into blocks once. A task joins one row block with one anchor block at a time and
returns at most k rows per window. Duplicate vectors are pruned to those that could win a tie-break,
which avoids comparing each anchor in a large group of duplicates with the entire group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage, stage_large_rows
from vegloom.llm.arrays import slice_by_count, expand_ranges
from vegloom.llm.norm_index import NormIndex
from vegloom.llm.rows import join_group_rows, salted_join
from vegloom.llm.vectors import (
    as_matrix,
    top_k_indices_per_group,
    top_k_rows_per_group,
    prune_excess_duplicates,
    is_finite,
    l2_norm,
)

_WINDOW_KEYS = ["anchor_id", "window_id"]
_HITS_SCHEMA = "anchor_id long, window_id long, vec_id long, score long"
# Blocks per task from each side of the join, unless the anchors can be broadcast.
_BLOCKS_PER_TILE = 16
# Small enough for a batch's partial scores to stay in the CPU cache.
_PAIRS_PER_BATCH = 2**16


@dataclass(frozen=True)
class MiningRules:
    """Selection criteria and tuning settings for hard negative mining.

    Each vector component *x* is quantized to floor(``resolution`` * *x*), so scores are exact
    integers. A negative must score between ``min_percent`` and ``max_percent`` of its positive's
    score: hard, but not so close that it is probably mislabelled.

    The remaining settings affect only performance. Thresholds decrease in ``steps`` equal steps, a
    block holds about ``block_values`` vector components, and each inverted list covers
    ``band_width`` dimensions.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    resolution: int = 256
    steps: int = 3
    block_values: int = 2**17
    band_width: int = 8

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.steps, self.band_width) < 1:
            raise ValueError(
                "positives, negatives, steps and band_width must be positive"
            )
        if not 0 <= self.min_percent < self.max_percent <= 100:
            raise ValueError("Need 0 <= min_percent < max_percent <= 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rules: MiningRules = MiningRules()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding`` columns, and ``is_anchor`` is a
    predicate that selects the anchor rows. Scores are inner products with the anchor. Positives
    are the top-scoring other rows with the anchor's label. Each positive's negatives are the
    top-scoring rows with a different label within the percentage range in ``rules``. A positive
    that scores below zero has no negatives.

    Ties are broken by the smaller id. Rows with a null id, label or vector, or a null or non-finite
    component, are excluded. Shorter or empty vectors are zero-padded. Rows are deduplicated by id,
    keeping the smallest (label, vector) pair. Other columns are ignored, regardless of their names.
    Empty input returns an empty result. Raises ``ValueError`` if vector norms are large enough for
    scores to overflow 64 bits; lower the resolution in that case.
    """
    vectors = _quantize_vectors(embeddings, is_anchor, rules.resolution)
    # Allow one extra row because a label's top-k may include the anchor itself.
    max_duplicates = max(rules.positives + 1, rules.negatives)
    blocks = _Blocks(
        prune_excess_duplicates(vectors, ["label", "vector"], max_duplicates), rules
    )
    anchors = vectors.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    max_score = F.ceil(l2_norm(F.col("vector")) * blocks.longest) + 1
    positive_window = {
        "window_id": F.col("anchor_id"),
        "low": F.lit(0).cast("long"),
        "high": max_score,
    }
    positives = blocks.fill(
        anchors.withColumns(positive_window), rules.positives, same_label=True
    )
    positives = positives.selectExpr(
        "anchor_id", "vec_id AS window_id", "score AS positive_score"
    )

    score = F.col("positive_score").cast("decimal(19, 0)")
    windows = positives.join(anchors, "anchor_id").withColumns(
        {
            "low": F.ceil(score * rules.min_percent / 100).cast("long"),
            "high": F.floor(score * rules.max_percent / 100).cast("long"),
        }
    )
    negatives = blocks.fill(
        windows.where("low <= high"), rules.negatives, same_label=False
    )
    return negatives.join(positives, _WINDOW_KEYS).selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(
    embeddings: DataFrame, is_anchor: Column, resolution: int
) -> DataFrame:
    """Return one ``(vec_id, label, vector, is_anchor)`` row per valid id, with the label hashed."""
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * resolution))
    quantized = embeddings.where(is_finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long"),
        F.struct("label", vector.alias("vector")).alias("row"),
        is_anchor.alias("is_anchor"),
    )
    return stage(
        quantized.where("vec_id IS NOT NULL AND row.label IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), F.bool_or("is_anchor").alias("is_anchor"))
        .select(
            "vec_id", F.xxhash64("row.label").alias("label"), "row.vector", "is_anchor"
        )
    )


class _Blocks:
    """Vectors packed into bounded-size blocks, hash-partitioned into *groups* by label."""

    def __init__(self, vectors: DataFrame, rules: MiningRules):
        n_vectors, n_dims, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(l2_norm(F.col("vector")))
        ).first()
        self.longest = max_norm or 0.0
        self._width = n_dims or 1
        self._rules = rules
        if self.longest >= 2**31:
            raise ValueError(
                f"Scores could overflow at a resolution of {rules.resolution}"
            )
        self._block_rows = max(rules.block_values // self._width, 1)
        self._groups = max(math.ceil(2 * n_vectors / self._block_rows), 1)
        grouped = vectors.withColumn("group", F.pmod("label", F.lit(self._groups)))
        packed = self._pack(grouped, "group", ["vec_id", "label", "vector"], "rows")
        self._rows = stage_large_rows(packed, _BLOCKS_PER_TILE)

    def fill(self, windows: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each window's top ``k`` rows scoring from ``low`` to ``high``, with ``rank``.

        ``windows`` must also have ``anchor_id``, ``window_id``, and the anchor's ``label`` and
        ``vector``.
        """
        # Floating-point products are much faster, and exact up to 53 bits.
        dtype = np.float64 if self.longest < 2**26 else np.int64
        block_join = _BlockJoin(
            k, same_label, self._width, self._rules.band_width, dtype
        )
        steps, results = self._rules.steps, []
        for steps_left in reversed(range(steps)):
            threshold = F.expr(f"low + (high - low) div {steps} * {steps_left}")
            windows = stage(windows.withColumn("threshold", threshold))
            if results and windows.isEmpty():
                break
            pairs = self._block_pairs(windows, self._groups if same_label else 1)
            hits = stage(
                top_k_rows_per_group(
                    pairs.mapInArrow(block_join.run, _HITS_SCHEMA), _WINDOW_KEYS, k
                )
            )
            completed_keys = hits.where(F.col("rank") == k).select(_WINDOW_KEYS)
            results.append(
                hits.join(completed_keys, _WINDOW_KEYS, "left_semi")
                if steps_left
                else hits
            )
            windows = windows.join(completed_keys, _WINDOW_KEYS, "left_anti")
        return reduce(DataFrame.unionByName, results)

    def _block_pairs(self, windows: DataFrame, n_scopes: int) -> DataFrame:
        """Return all ``(rows, anchors)`` block pairs in each scope (one group or all groups)."""
        window = F.struct("window_id", "threshold", "high")
        anchors = (
            windows.groupBy("anchor_id", "label")
            .agg(
                F.first("vector").alias("vector"),
                F.collect_list(window).alias("windows"),
            )
            .withColumn("scope", F.pmod("label", F.lit(n_scopes)))
        )
        columns = ["anchor_id", "label", "vector", "windows"]
        anchor_blocks = self._pack(anchors, "scope", columns, "anchors")
        row_blocks = self._rows.withColumn("scope", F.pmod("group", F.lit(n_scopes)))
        pairs = salted_join(
            row_blocks,
            anchor_blocks,
            "scope",
            ("vec_id", "anchor_id"),
            _BLOCKS_PER_TILE,
        )
        return pairs.select("rows", "anchors")

    def _pack(
        self, df: DataFrame, key: str, columns: list[str], output_col: str
    ) -> DataFrame:
        """Pack each key's rows into as many blocks as needed, each tagged with its smallest id."""
        id_col = columns[0]
        key_counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
        block = F.pmod(F.xxhash64(id_col), F.ceil(F.col("n_rows") / self._block_rows))
        return (
            join_group_rows(df, key_counts, key, id_col)
            .withColumn("block", block)
            # Use a fixed partition count because blocks are small in bytes but costly to process.
            .repartition(get_target_parallelism(df.sparkSession), key, "block")
            .groupBy(key, "block")
            .agg(
                F.min(id_col).alias(id_col),
                F.collect_list(F.struct(*columns)).alias(output_col),
            )
            .drop("block")
        )


@dataclass(frozen=True)
class _BlockJoin:
    """Threshold similarity join between a row block and an anchor block."""

    size: int
    same_label: bool
    width: int
    band_width: int
    dtype: type

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, anchors in zip(batch["rows"], batch["anchors"]):
                hits = np.concatenate(
                    list(self._hits(rows.values, anchors.values)), axis=1
                )
                yield pa.record_batch(list(hits), [*_WINDOW_KEYS, "vec_id", "score"])

    def _hits(
        self, rows: pa.StructArray, anchors: pa.StructArray
    ) -> Iterator[np.ndarray]:
        ids, labels, vectors = self._unpack(rows)
        anchor_ids, anchor_labels, anchor_vectors = self._unpack(anchors)
        windows = anchors.field("windows")
        window_ids, lows, highs = (
            field.to_numpy() for field in windows.flatten().flatten()
        )
        n_windows = windows.value_lengths().to_numpy()
        offsets = np.cumsum(n_windows) - n_windows
        thresholds = np.minimum.reduceat(lows, offsets)
        anchor_norms = np.maximum(np.linalg.norm(anchor_vectors, axis=1), 1)
        index = NormIndex(vectors, (thresholds / anchor_norms).min(), self.band_width)

        for chunk in slice_by_count(len(anchors), _PAIRS_PER_BATCH // len(rows)):
            pair_mask = (labels[:, None] == anchor_labels[chunk]) == self.same_label
            pair_mask &= ids[:, None] != anchor_ids[chunk]
            row_idx, anchor_idx, scores = index.join(
                anchor_vectors[chunk], thresholds[chunk], pair_mask
            )
            hit_idx, window_idx = expand_ranges(
                offsets[chunk][anchor_idx], n_windows[chunk][anchor_idx]
            )
            in_range = (lows[window_idx] <= scores[hit_idx]) & (
                scores[hit_idx] <= highs[window_idx]
            )
            hit_idx = hit_idx[in_range]
            window_idx = window_idx[in_range]
            top_k = top_k_indices_per_group(
                window_idx, scores[hit_idx], ids[row_idx[hit_idx]], self.size
            )
            hit_idx = hit_idx[top_k]
            window_idx = window_idx[top_k]
            hit_anchor_ids = anchor_ids[chunk][anchor_idx[hit_idx]]
            yield np.stack(
                [
                    hit_anchor_ids,
                    window_ids[window_idx],
                    ids[row_idx[hit_idx]],
                    scores[hit_idx],
                ]
            )

    def _unpack(
        self, block: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, labels, vectors, *_ = block.flatten()
        return (
            ids.to_numpy(),
            labels.to_numpy(),
            as_matrix(vectors, self.width, self.dtype),
        )
