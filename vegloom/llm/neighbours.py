"""Approximate nearest neighbour search with balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and replicated to a few more
lists if it lies near a cluster boundary. A query finds its nearest centroids through a graph
broadcast to every task, and probes the lists whose centroids are within a distance threshold. The
threshold's ratio and reference centroid are calibrated on a sample of the queries, against a
brute-force scan of all rows.

Similarity is the inner product. Vectors are divided by the maximum norm and augmented with one
component that places them on the unit sphere, where the largest product is the smallest distance.

Neighbouring lists are grouped into a *shard*. Each vector or query is shuffled once to every shard
it is routed to, and a shard with too many of either is split into tiles. Duplicate vectors are
pruned before the shuffle, keeping only those that could win a tie-break.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.skew import ensure_min_partitions, get_target_parallelism
from vegloom.distributed.staging import stage, stage_large_rows
from vegloom.llm.arrays import slice_by_count, is_run_start
from vegloom.llm.batches import to_list_array
from vegloom.llm.centroids import CentroidGraph
from vegloom.llm.list_scan import Vectors, scan_inverted_lists
from vegloom.llm.pieces import Pieces
from vegloom.llm.vectors import (
    as_matrix,
    top_k_rows_per_group,
    prune_excess_duplicates,
    is_finite,
    l2_norm,
)

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ROUTES_SCHEMA = "routes array<struct<shard int, lists array<int>>>"
# Approximate minimum number of sampled vectors per centroid.
_SAMPLES_PER_LIST = 8
# A query may probe thousands of lists, so routes are built and read in batches of this many rows.
_ROUTING_BATCH_SIZE = 512
# Candidate base ranks for calibrating ``PruningSettings``.
_BASE_RANKS = (1, 4, 16)

# Maps the centroid graph and a matrix of vectors to (vector index, list id) pairs.
ListSelector = Callable[[CentroidGraph, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building and searching an index.

    The index has one posting list per ``list_rows`` rows, up to ``max_lists``. Centroids are fitted
    on a sample of about ``sample_values`` components, which also bounds their broadcast size. Each
    vector is assigned to up to ``max_copies`` lists, whose centroids are within ``boundary_ratio``
    times the squared distance to the nearest one. A task holds about ``tile_values`` components
    each of indexed rows and of queries. Recall is measured on ``trial_queries`` sampled queries.
    """

    list_rows: int = 64
    max_lists: int = 2**14
    sample_values: int = 2**23
    max_copies: int = 4
    boundary_ratio: float = 1.1
    tile_values: int = 2**22
    trial_queries: int = 256

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("Every setting of an index must be at least 1")

    def tile_rows(self, width: int) -> int:
        """Return how many vectors of dimension ``width`` a task holds from each side of a tile."""
        return max(self.tile_values // width, 1)


@dataclass(frozen=True)
class PruningSettings:
    """Probe the lists within ``ratio`` times the squared distance to the ``base_rank``-th centroid.

    Rank 1, the nearest centroid, works well for clustered data. For unclustered data that distance
    is noisy, so some queries probe too few lists and others far too many.
    """

    ratio: float
    base_rank: int = 1


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Every row is indexed, and enough lists
    are probed to reach the target ``recall``, averaged over the queries. A query matches all other
    ids if there are fewer than ``k``. Scores are double-precision inner products.

    Ties are broken by the smaller id. Rows with a null id are ignored, as are vectors that are
    null, empty, zero or have a null or non-finite component. Shorter vectors are zero-padded.
    Duplicate rows and ids are deduplicated, keeping the best score. Other columns are ignored
    regardless of name, and the result is empty if either input is empty.
    """
    return PostingIndex.build(embeddings, settings).search(queries, k, recall)


class _Router:
    """The fitted part of an index, which routes rows and queries to their posting lists."""

    def __init__(
        self, spark: SparkSession, graph: CentroidGraph, longest: float, shards: int
    ):
        self.graph = graph
        self.longest = longest
        self.shards = shards
        self.width = graph.centroids.shape[1] - 1
        self._shared_graph = spark.sparkContext.broadcast(graph)

    def file(self, rows: DataFrame, settings: IndexSettings) -> DataFrame:
        """Assign the rows to their posting lists and stage the result."""
        return self.route(rows, partial(_assign_lists, self.longest, settings))

    def route(self, rows: DataFrame, select_lists: ListSelector) -> DataFrame:
        """Stage the rows with their list ``routes``, and add a ``place`` hash for salting."""
        graph = self._shared_graph
        width = self.width
        shards = self.shards

        def add_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_count(len(batch), _ROUTING_BATCH_SIZE):
                    row_idx, list_ids = select_lists(
                        graph.value, as_matrix(batch["embedding"][chunk], width)
                    )
                    shard_ids = list_ids * shards // len(graph.value.centroids)
                    yield batch[chunk].append_column(
                        "routes", _build_routes(row_idx, shard_ids, list_ids)
                    )

        routed = rows.mapInArrow(add_routes, f"{rows.schema.toDDL()}, {_ROUTES_SCHEMA}")
        # The file path and row index distinguish identical rows and are stable across task retries.
        salt = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        return stage_large_rows(routed, _ROUTING_BATCH_SIZE).withColumn("place", salt)


@dataclass(frozen=True)
class PostingIndex:
    """A reusable inverted index of all valid rows, materialised on the cluster.

    ``postings`` holds each row's ``vec_id``, ``embedding`` and ``routes`` (list ids grouped by
    shard). ``router`` is ``None`` for an empty index.
    """

    postings: DataFrame
    router: _Router | None
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PostingIndex":
        """Fit centroids on a sample and assign every row to its posting lists."""
        rows = _filter_valid_embeddings(embeddings)
        spark = embeddings.sparkSession
        n_rows, width, max_norm = rows.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(l2_norm(F.col("embedding")))
        ).first()
        if not n_rows:
            return cls(rows.limit(0), None, settings)
        sample = _sample_vectors(
            rows, n_rows, max(settings.sample_values // width, 1), width
        )
        n_lists = min(n_rows / settings.list_rows, len(sample.ids) / _SAMPLES_PER_LIST)
        graph = CentroidGraph.fit(
            _project_to_unit_sphere(sample.values, max_norm),
            min(math.ceil(n_lists), settings.max_lists),
        )
        n_shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows * settings.max_copies / settings.tile_rows(width)),
        )
        router = _Router(spark, graph, max_norm, n_shards)
        return cls(router.file(rows, settings), router, settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PostingIndex":
        """Load a saved index, collecting only its centroids (at most ``max_lists``)."""
        metadata = json.loads(spark.read.text(f"{folder}/layout").first().value)
        router = None
        if metadata["router"]:
            graph = CentroidGraph.from_table(
                spark.read.parquet(f"{folder}/lists").toArrow()
            )
            router = _Router(spark, graph, **metadata["router"])
        postings = spark.read.parquet(f"{folder}/postings")
        return cls(postings, router, IndexSettings(**metadata["settings"]))

    def save(self, folder: str) -> None:
        """Save the index to a new folder, writing ``layout`` last so a partial save cannot load."""
        spark = self.postings.sparkSession
        router = self.router
        self.postings.write.parquet(f"{folder}/postings")
        if router:
            spark.createDataFrame(router.graph.to_table()).write.parquet(
                f"{folder}/lists"
            )
        router_params = router and {"longest": router.longest, "shards": router.shards}
        metadata = json.dumps(
            {"settings": asdict(self.settings), "router": router_params}
        )
        spark.range(0, 1, numPartitions=1).select(F.lit(metadata)).write.text(
            f"{folder}/layout"
        )

    def extended(self, embeddings: DataFrame) -> "PostingIndex":
        """Return a new index with the rows appended, without refitting or moving existing rows.

        Rows from a different distribution slow searches down, since searches still calibrate to
        the target recall. Raises ``ValueError`` if a vector exceeds the index's dimension.
        """
        if not self.router:
            return self.build(embeddings, self.settings)
        rows = _filter_valid_embeddings(embeddings)
        if not rows.where(F.size("embedding") > self.router.width).isEmpty():
            raise ValueError(
                f"The index holds vectors of up to {self.router.width} components"
            )
        new_postings = self.router.file(rows, self.settings)
        return replace(self, postings=self.postings.unionByName(new_postings))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.96,
        pruning: PruningSettings | None = None,
    ) -> DataFrame:
        """Search as in ``find_nearest_neighbours``. Pass ``pruning`` to skip calibration."""
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        queries = stage(_filter_valid_embeddings(queries).distinct())
        if not self.router or queries.isEmpty():
            matches = queries.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
        else:
            # Keep k + 1 duplicates because one of the top matches may be the query's own row.
            index = replace(
                self,
                postings=prune_excess_duplicates(self.postings, ["embedding"], k + 1),
            )
            pruning = pruning or index._calibrate(queries, k, recall)
            probes = self.router.route(
                ensure_min_partitions(queries), partial(_select_probe_lists, pruning, k)
            )
            matches = index._scan(probes, k)
        # Deduplicate matches, since a vector can be found in several shards.
        unique_matches = (
            matches.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return top_k_rows_per_group(unique_matches, ["query_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _calibrate(self, queries: DataFrame, k: int, recall: float) -> PruningSettings:
        """Choose the pruning that reaches ``recall`` on sampled queries and scans the fewest rows."""
        graph = self.router.graph
        sample = _sample_vectors(
            queries, queries.count(), self.settings.trial_queries, self.router.width
        )
        ground_truth = self._brute_force(sample, k)
        if not len(ground_truth):
            return PruningSettings(1.0)
        neighbour_idx, list_ids = _flatten_routes(ground_truth)
        query_idx = np.searchsorted(sample.ids, ground_truth["query_id"].to_numpy())[
            neighbour_idx
        ]
        starts = np.flatnonzero(is_run_start(neighbour_idx))
        distances = graph.all_distances(_project_to_unit_sphere(sample.values))
        sorted_distances = np.sort(distances, axis=1)
        scan_costs = {PruningSettings(math.inf): math.inf}
        for rank in (rank for rank in _BASE_RANKS if rank <= len(graph.centroids)):
            min_ratios = np.minimum.reduceat(
                distances[query_idx, list_ids] / sorted_distances[query_idx, rank - 1],
                starts,
            )
            for ratio in np.quantile(min_ratios, np.linspace(recall, 1, 9)[1:]):
                pruning = PruningSettings(float(ratio), rank)
                is_probed = np.zeros(distances.shape, bool)
                is_probed[_select_probe_lists(pruning, k, graph, sample.values)] = True
                if (
                    np.logical_or.reduceat(
                        is_probed[query_idx, list_ids], starts
                    ).mean()
                    >= recall
                ):
                    scan_costs[pruning] = is_probed.sum(axis=0) @ graph.sizes
                    break
        return min(scan_costs, key=scan_costs.get)

    def _brute_force(self, queries: Vectors, k: int) -> pa.Table:
        """Return the exact neighbours of a bounded sample of queries, with their ``routes``."""
        width = self.router.width

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = Vectors.of(pa.table(batch), width)
                all_pairs = [(np.arange(len(queries.ids)), np.arange(len(batch)))]
                query_idx, row_idx, scores = scan_inverted_lists(
                    queries, rows, all_pairs, k
                )
                columns = {
                    "query_id": queries.ids[query_idx],
                    "vec_id": rows.ids[row_idx],
                    "score": scores,
                }
                yield pa.record_batch(
                    {**columns, "routes": batch["routes"].take(row_idx)}
                )

        matches = self.postings.mapInArrow(
            scan_batches, f"{_MATCHES_SCHEMA}, {_ROUTES_SCHEMA}"
        )
        return top_k_rows_per_group(matches, ["query_id"], k).toArrow()

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` matches for each query within each tile."""
        sides = {"row_band": self.postings, "query_band": probes}
        width = self.router.width
        row_bands, query_bands = (
            side.select(F.explode("routes.shard").alias("shard"))
            .groupBy("shard")
            .agg(
                F.ceil(F.count("*") / self.settings.tile_rows(width)).alias(
                    f"n_{band_col}"
                )
            )
            for band_col, side in sides.items()
        )
        # Safe to broadcast: there are no more non-empty shards than posting lists.
        band_counts = F.broadcast(stage(row_bands.join(query_bands, "shard")))

        def group_by_tile(band_col: str, other_band_col: str) -> GroupedData:
            return (
                sides[band_col]
                .select("vec_id", "embedding", "place", F.inline("routes"))
                .join(band_counts, "shard")
                .withColumn(band_col, F.pmod("place", f"n_{band_col}"))
                .withColumn(
                    other_band_col,
                    F.explode(F.sequence(F.lit(0), F.col(f"n_{other_band_col}") - 1)),
                )
                .select("vec_id", "embedding", "lists", "shard", *sides)
                # Fix the partition count because tiles are small in bytes but expensive to compute.
                .repartition(
                    get_target_parallelism(probes.sparkSession), "shard", *sides
                )
                .groupBy("shard", *sides)
            )

        def scan(tile_postings: pa.Table, tile_probes: pa.Table) -> pa.Table:
            return _scan_tile(tile_postings, tile_probes, width, k)

        cogrouped = group_by_tile("row_band", "query_band").cogroup(
            group_by_tile("query_band", "row_band")
        )
        return cogrouped.applyInArrow(scan, _MATCHES_SCHEMA)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    return embeddings.select(F.col("vec_id").cast("long"), vector).where(
        F.isnotnull("vec_id") & is_finite(vector) & F.exists(vector, lambda x: x != 0)
    )


def _sample_vectors(rows: DataFrame, n_rows: int, size: int, width: int) -> Vectors:
    """Return a deterministic sample of up to ``size`` rows with distinct ids, sorted by id."""
    fraction = 2 * size / n_rows
    while True:
        candidates = rows.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(2**53)) < fraction * 2**53
        )
        deduplicated = candidates.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
        sample = deduplicated.orderBy(F.xxhash64("vec_id")).limit(size).toArrow()
        # Duplicate ids can leave the sample too small, in which case retry with a larger fraction.
        if len(sample) == size or fraction >= 1:
            return Vectors.of(sample.sort_by("vec_id"), width)
        fraction *= 8


def _project_to_unit_sphere(
    vectors: np.ndarray, longest: float | None = None
) -> np.ndarray:
    """Project onto the unit sphere, scaling rows by ``longest`` and queries by their own norm."""
    norms = longest or np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    scaled = vectors / norms
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.vecdot(scaled, scaled), 0))]
    )


def _assign_lists(
    longest: float, settings: IndexSettings, graph: CentroidGraph, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return graph.assign(
        _project_to_unit_sphere(vectors, longest),
        settings.boundary_ratio,
        settings.max_copies,
    )


def _select_probe_lists(
    pruning: PruningSettings, k: int, graph: CentroidGraph, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return graph.select(
        _project_to_unit_sphere(vectors), pruning.ratio, k + 1, pruning.base_rank
    )


def _build_routes(
    row_idx: np.ndarray, shard: np.ndarray, lists: np.ndarray
) -> pa.ListArray:
    """Group each row's list ids by shard. Every row must have at least one list."""
    order = np.lexsort((lists, row_idx))
    row_idx, shard = row_idx[order], shard[order]
    starts = np.flatnonzero(is_run_start(row_idx, shard))
    grouped = to_list_array(
        lists[order].astype(np.int32), np.diff(starts, append=len(row_idx))
    )
    routes = pa.record_batch(
        {"shard": shard[starts].astype(np.int32), "lists": grouped}
    )
    return to_list_array(routes.to_struct_array(), np.bincount(row_idx[starts]))


def _flatten_routes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a table's ``routes`` column into parallel arrays of row indices and list ids."""
    routes = Pieces.of(table["routes"].combine_chunks())
    lists = Pieces.of(pc.struct_field(routes.values, "lists"))
    return routes.owner[lists.owner], lists.values.to_numpy()


def _scan_tile(postings: pa.Table, probes: pa.Table, width: int, k: int) -> pa.Table:
    def group_by_list(table: pa.Table) -> dict[int, np.ndarray]:
        lists = Pieces.of(table["lists"].combine_chunks())
        order = np.argsort(lists.values.to_numpy(), kind="stable")
        list_ids, starts = np.unique(lists.values.to_numpy()[order], return_index=True)
        return dict(zip(list_ids.tolist(), np.split(lists.owner[order], starts[1:])))

    rows_by_list = group_by_list(postings)
    rows = Vectors.of(postings, width)
    queries = Vectors.of(probes, width)
    lists = (
        (probe_idx, rows_by_list[list_id])
        for list_id, probe_idx in group_by_list(probes).items()
        if list_id in rows_by_list
    )
    query_idx, row_idx, scores = scan_inverted_lists(queries, rows, lists, k)
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": rows.ids[row_idx],
            "score": scores,
        }
    )
