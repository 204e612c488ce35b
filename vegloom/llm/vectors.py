"""Shared helpers for embedding search: vector validation, matrix conversion and top-k selection."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.llm.arrays import expand_ranges, positions_in_run

# Score bounds are widened by this fraction of the product of the two vector norms, which far
# exceeds any accumulated floating-point error.
EPSILON = 1e-9
# A duplicate group is pruned only if it holds more than 1 / _MAX_DUPLICATE_GROUPS of all rows,
# which bounds the number of group hashes to broadcast.
_MAX_DUPLICATE_GROUPS = 2**18


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def as_matrix(
    vectors: pa.ListArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to matrix rows, truncating or zero-padding each to ``width`` components."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(dtype)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), dtype)
    row_idx, col_idx = expand_ranges(np.zeros_like(lengths), lengths)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def top_k_indices_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores in rank order, smaller id first on ties."""
    order = np.lexsort((ids, -scores, groups))
    return order[positions_in_run(groups[order]) < k]


def top_k_rows_per_group(
    scored_df: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by ``score``, with a ``rank`` column.

    Ties are broken by the smaller ``vec_id``. Spark limits each group to ``k`` rows per partition
    before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.withColumn("rank", rank).where(F.col("rank") <= k)


def prune_excess_duplicates(
    df: DataFrame, key_cols: Sequence[str], k: int
) -> DataFrame:
    """Drop rows of large duplicate groups in a staged DataFrame that can never rank in a top ``k``.

    Duplicates have equal values in ``key_cols``. They always tie on score and ties are broken by
    the smaller ``vec_id``, so the ``k`` smallest ids in a group outrank the rest. Only rows in
    large groups are shuffled, and each partition limits its rows per group before the final ranking.
    """
    key_hash = F.xxhash64(*key_cols)
    is_large = F.col("count") > max(k, df.count() // _MAX_DUPLICATE_GROUPS)
    hot_keys = stage(
        df.groupBy(key_hash.alias("content")).count().where(is_large).select("content")
    )
    if hot_keys.isEmpty():
        return df
    duplicates_df, remaining_df = (
        df.join(F.broadcast(hot_keys), key_hash == hot_keys["content"], how)
        for how in ("left_semi", "left_anti")
    )
    id_rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy("vec_id"))
    ranked_df = duplicates_df.dropDuplicates(["vec_id", *key_cols]).withColumn(
        "seniority", id_rank
    )
    return remaining_df.unionByName(
        stage(ranked_df.where(F.col("seniority") <= k).drop("seniority"))
    )
