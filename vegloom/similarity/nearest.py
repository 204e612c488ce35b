"""Approximate nearest-neighbour search for labelled surveys, using sorted-neighbourhood blocking.

When plant lists are sorted under a random permutation of the taxa, the probability that two lists
share a prefix rises with their Jaccard similarity (an LSH forest; Bawa, Condie and Ganesan, 2005).
Each sort order is split into blocks (``stretch``) with a fixed number of labelled surveys, and each
unlabelled survey is compared exactly against its block. Work per survey is therefore bounded
regardless of skew, and the number of sort orders grows logarithmically with the data.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_running_totals
from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import Block, build_presence_matrix
from vegloom.functions.values import floor_div
from vegloom.operators.surveys import presences, survey_habitats

SURVEYS_PER_BLOCK = 2000
SORT_ORDERS_PER_DOUBLING = 1.25

_COLUMNS_PER_MATMUL = 2000
_TILE_KEY = ["order", "stretch", "batch"]
_MATCH_SCHEMA = "survey string, neighbour string, habitat string, jaccard double"


def find_nearest_labelled_surveys(
    observations: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 5,
    stretch_surveys: int = SURVEYS_PER_BLOCK,
) -> DataFrame:
    """Return each unlabelled survey's nearest labelled surveys with their exact ``jaccard``.

    The search is exact if all labelled surveys fit in one block of ``stretch_surveys``, and
    approximate otherwise. A survey gets fewer than ``n_neighbours`` matches only if no other
    labelled survey shares a taxon with it.
    """
    matrix = build_presence_matrix(presences(observations))
    surveys_df = stage(
        matrix.rows.drop("row_id").join(survey_habitats(labels), "survey", "left")
    )
    tiles_df = _assign_tiles(surveys_df, stretch_surveys).repartition(
        get_target_parallelism(surveys_df.sparkSession), *_TILE_KEY
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_top_k_in_tile(tile, n_neighbours)

    matches_df = stage(
        _select_top_k_matches(
            tiles_df.groupBy(_TILE_KEY).applyInArrow(search_tile, _MATCH_SCHEMA),
            n_neighbours,
        )
    )
    complete_df = matches_df.where(F.col("neighbour_pos") == n_neighbours)
    incomplete_df = surveys_df.where(F.isnull("habitat")).join(
        complete_df, "survey", "left_anti"
    )
    fallback_df = _find_candidates_by_shared_taxon(
        incomplete_df, surveys_df.where(F.isnotnull("habitat")), n_neighbours
    )
    return _select_top_k_matches(
        matches_df.drop("neighbour_pos").unionByName(fallback_df), n_neighbours
    )


def _assign_tiles(surveys_df: DataFrame, block_size: int) -> DataFrame:
    """Assign surveys to tiles: a block of labelled surveys plus a batch of its unlabelled ones."""
    is_labelled = F.isnotnull("habitat")
    n_labelled = max(1, surveys_df.where(is_labelled).count())
    n_blocks = math.ceil(n_labelled / block_size)
    n_orders = 1 + math.ceil(SORT_ORDERS_PER_DOUBLING * math.log2(n_blocks))

    sort_key = F.sort_array(
        F.transform("columns", lambda column: F.hash(column, "order"))
    )
    replicated_df = surveys_df.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(n_orders)))
    )
    indicators = {
        "n_labelled": is_labelled.cast("int"),
        "n_unlabelled": (~is_labelled).cast("int"),
    }
    keyed_df = replicated_df.withColumn("key", sort_key)
    ranked_df = add_running_totals(
        keyed_df, indicators, ["key", "survey"], within=["order"]
    )
    block_id = floor_div(
        F.greatest(F.col("n_labelled") - 1, F.lit(0)) * n_blocks, n_labelled
    )
    assigned_df = stage(
        ranked_df.select(
            *replicated_df.columns,
            block_id.alias("stretch"),
            floor_div(F.col("n_unlabelled"), block_size).alias("batch"),
        )
    )
    queries_df = assigned_df.where(~is_labelled)
    tile_keys_df = queries_df.select(_TILE_KEY).distinct()
    candidates_df = (
        assigned_df.where(is_labelled)
        .drop("batch")
        .join(tile_keys_df, ["order", "stretch"])
    )
    return queries_df.unionByName(candidates_df)


def _find_top_k_in_tile(tile: pa.Table, n_neighbours: int) -> pa.Table:
    habitat = tile["habitat"]
    queries = tile.filter(habitat.is_null())
    candidates = tile.filter(habitat.is_valid())
    left = Block.of(queries["columns"])
    right = Block.of(candidates["columns"])
    overlaps = np.zeros((len(left), len(right)), dtype=np.float32)
    common_columns = np.intersect1d(left.columns, right.columns)
    for columns in np.array_split(
        common_columns, len(common_columns) // _COLUMNS_PER_MATMUL + 1
    ):
        overlaps += left.dense(columns) @ right.dense(columns).T
    # Overlap divided by the sum of both sizes gives the same ranking as the Jaccard index.
    scores = overlaps / np.add.outer(left.sizes, right.sizes, dtype=np.float32)
    top_k = np.empty((len(left), min(n_neighbours, len(right))), dtype=np.int64)
    for rank in range(top_k.shape[1]):
        top_k[:, rank] = scores.argmax(axis=1)
        scores[np.arange(len(left)), top_k[:, rank]] = -1
    query_idx, ranks = np.nonzero(np.take_along_axis(overlaps, top_k, axis=1))
    neighbour_idx = top_k[query_idx, ranks]
    n_shared = overlaps[query_idx, neighbour_idx].astype(np.int64)
    return pa.table(
        {
            "survey": queries["survey"].take(query_idx),
            "neighbour": candidates["survey"].take(neighbour_idx),
            "habitat": candidates["habitat"].take(neighbour_idx),
            "jaccard": n_shared
            / (left.sizes[query_idx] + right.sizes[neighbour_idx] - n_shared),
        }
    )


def _find_candidates_by_shared_taxon(
    queries_df: DataFrame, labelled_df: DataFrame, n_neighbours: int
) -> DataFrame:
    """Return fallback candidates: the shortest labelled lists containing each of a query's taxa."""
    taxon_window = Window.partitionBy("column").orderBy(F.size("columns"), "survey")
    candidates_df = (
        labelled_df.withColumn("column", F.explode("columns"))
        .withColumn("place", F.row_number().over(taxon_window))
        .where(F.col("place") <= n_neighbours)
        .withColumnsRenamed({"survey": "neighbour", "columns": "offered"})
    )
    n_shared = F.size(F.array_intersect("columns", "offered"))
    jaccard = n_shared / (F.size("columns") + F.size("offered") - n_shared)
    return (
        queries_df.select("survey", "columns", F.explode("columns").alias("column"))
        .join(candidates_df, "column")
        .select("survey", "neighbour", "habitat", jaccard.alias("jaccard"))
    )


def _select_top_k_matches(matches_df: DataFrame, n_neighbours: int) -> DataFrame:
    similarity_window = Window.partitionBy("survey").orderBy(
        F.desc("jaccard"), "neighbour"
    )
    return (
        matches_df.withColumn("neighbour_pos", F.dense_rank().over(similarity_window))
        .where(F.col("neighbour_pos") <= n_neighbours)
        .select("survey", "neighbour", "neighbour_pos", "habitat", "jaccard")
        .distinct()
    )
