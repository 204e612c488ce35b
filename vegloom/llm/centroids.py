"""In-memory component of the vector index: a neighbour graph over balanced cluster centroids.

Points and centroids are unit vectors, and all distances are squared Euclidean distances.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vegloom.llm.arrays import slice_by_count, is_run_start, positions_in_run

# Number of distances held in memory at a time.
_DISTANCES_PER_BATCH = 2**21
# Lower bound on distances, to avoid division by zero.
_EPSILON = 1e-12
# Links per centroid to its nearest neighbours among all centroids, every 16th and every 256th.
# Long-range links let a search escape dense regions.
_LINKS_BY_STRIDE = {1: 20, 16: 8, 256: 4}
# Maximum reverse links per centroid. Without them, a remote cluster might have no incoming links.
_MAX_REVERSE_LINKS = 8
_DEGREE = sum(_LINKS_BY_STRIDE.values()) + _MAX_REVERSE_LINKS
# Minimum number of nearest centroids that a search expands.
_BEAM_WIDTH = 32
# A search uses as many entry points as its beam width, or every Nth centroid in a large graph.
_START_STRIDE = 16
_SPLIT_ROUNDS, _REFINING_ROUNDS = 4, 2


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids with their adjacency ``links`` and cluster ``sizes`` in the training sample."""

    centroids: np.ndarray
    links: np.ndarray
    sizes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "CentroidGraph":
        """Partition a sample into up to ``n_lists`` balanced clusters and link their centroids.

        Clusters with adjacent IDs are close together in the vector space.
        """
        labels = np.zeros(len(sample), np.int64)
        for cluster_id, members in enumerate(
            _bisect_balanced(sample, np.arange(len(sample)), n_lists)
        ):
            labels[members] = cluster_id
        for _ in range(_REFINING_ROUNDS + 1):
            centroids = _compute_mean_directions(sample, labels)
            labels = _find_nearest_centroids(sample, centroids, 1)[0][:, 0]
        non_empty_ids, sizes = np.unique_counts(labels)
        return cls(
            centroids[non_empty_ids],
            _build_neighbour_graph(centroids[non_empty_ids]),
            sizes,
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "CentroidGraph":
        """Deserialize a graph from the output of ``to_table``. Rows may be in any order."""
        sorted_table = table.sort_by("list")
        return cls(
            *(
                np.stack(sorted_table[name].to_numpy())
                for name in ("centroid", "links", "size")
            )
        )

    def to_table(self) -> pa.Table:
        """Serialize to one row per ``list``, with its ``centroid``, ``links`` and ``size``."""
        scalar_columns = {"list": np.arange(len(self.sizes)), "size": self.sizes}
        return pa.table(
            {
                **scalar_columns,
                "centroid": list(self.centroids),
                "links": list(self.links),
            }
        )

    def distances(self, points: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the distance from each point to the centroid of its corresponding list."""
        return _to_squared_distances(np.vecdot(points, self.centroids[list_ids]))

    def all_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the distance matrix between a small batch of points and all centroids."""
        return _to_squared_distances(points @ self.centroids.T)

    def assign(
        self, points: np.ndarray, ratio: float, most: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest list, replicating boundary points to nearby lists.

        A point goes to up to ``most`` lists, which are at most ``ratio`` times as far as the
        nearest and lie in different directions from it. Returns ``(point_indices, list_ids)``.
        """
        list_ids, distances = _find_nearest_centroids(points, self.centroids, 2 * most)
        is_close = distances <= ratio * distances[:, :1]
        point_indices, ranks = np.nonzero(
            _select_diverse_neighbours(
                self.centroids, list_ids, distances, is_close, most
            )
        )
        return point_indices, list_ids[point_indices, ranks]

    def select(
        self, queries: np.ndarray, ratio: float, rows: int, base_rank: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the lists to probe for each query, as ``(query_indices, list_ids)``.

        Selects lists at most ``ratio`` times as far as the list at ``base_rank``, where the nearest
        has rank 1. The next nearest are added until the selection is known to hold ``rows`` rows.
        """
        beam_width = max(_BEAM_WIDTH, rows, base_rank)
        base_index = min(base_rank, len(self.centroids)) - 1
        cost_per_query = (
            len(self.centroids) + beam_width * _DEGREE * queries.shape[1] // 4
        )
        selected_pairs = [np.zeros((2, 0), np.int64)]
        for batch in slice_by_count(
            len(queries), _DISTANCES_PER_BATCH // cost_per_query
        ):
            query_indices, list_ids, distances = self._walk(
                queries[batch], ratio, base_index, beam_width
            )
            query_starts = np.arange(len(query_indices)) - positions_in_run(
                query_indices
            )
            row_offsets = np.cumsum(self.sizes[list_ids]) - self.sizes[list_ids]
            is_selected = (
                distances <= ratio * distances[query_starts + base_index]
            ) | (row_offsets - row_offsets[query_starts] < rows)
            selected_pairs.append(
                np.stack([query_indices + batch.start, list_ids])[:, is_selected]
            )
        return tuple(np.concatenate(selected_pairs, axis=1))

    def _walk(
        self, queries: np.ndarray, ratio: float, base_index: int, beam_width: int
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorized best-first search over the graph for a batch of queries.

        The number of nearest candidates to expand doubles at each step. The search ends once the
        ``beam_width`` nearest candidates and all those within the distance ratio are expanded.
        Returns ``(query_indices, list_ids, distances)``, sorted by query and then by distance.
        """
        n_centroids = len(self.centroids)
        frontier_size = 1
        is_visited = np.zeros((len(queries), n_centroids), bool)
        entry_points = np.linspace(
            0, n_centroids - 1, max(beam_width, n_centroids // _START_STRIDE)
        )
        is_visited[:, entry_points.astype(int)] = True
        query_indices, list_ids = np.nonzero(is_visited)
        distances, is_open = self.distances(queries[query_indices], list_ids), np.ones(
            len(query_indices), bool
        )
        while True:
            order = np.argsort(distances)
            # Batches are small enough for 16-bit query indices, which sort in linear time.
            order = order[
                np.argsort(query_indices[order].astype(np.uint16), kind="stable")
            ]
            ranks = positions_in_run(query_indices[order])
            max_distances = (
                ratio * distances[order[np.arange(len(order)) - ranks + base_index]]
            )
            keep_mask = (ranks < beam_width) | (distances[order] <= max_distances)
            keep_indices = order[keep_mask]
            query_indices, list_ids, distances, is_open = (
                a[keep_indices] for a in (query_indices, list_ids, distances, is_open)
            )
            if not is_open.any():
                return query_indices, list_ids, distances

            expand_mask = is_open & (ranks[keep_mask] < frontier_size)
            frontier_size = min(2 * frontier_size, n_centroids)
            neighbour_keys = (
                query_indices[expand_mask, None] * n_centroids
                + self.links[list_ids[expand_mask]]
            ).ravel()
            neighbour_keys = np.sort(
                neighbour_keys[~is_visited.ravel()[neighbour_keys]]
            )
            new_query_indices, new_list_ids = np.divmod(
                neighbour_keys[is_run_start(neighbour_keys)], n_centroids
            )
            is_visited[new_query_indices, new_list_ids] = True
            query_indices, list_ids = np.append(
                query_indices, new_query_indices
            ), np.append(list_ids, new_list_ids)
            distances = np.append(
                distances, self.distances(queries[new_query_indices], new_list_ids)
            )
            is_open = np.append(
                is_open & ~expand_mask, np.ones(len(new_list_ids), bool)
            )


def _to_squared_distances(dot_products: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * dot_products, _EPSILON)


def _bisect_balanced(
    points: np.ndarray, members: np.ndarray, n_clusters: int
) -> list[np.ndarray]:
    """Recursively bisect members with 2-means, sizing each side by its share of the clusters."""
    n_clusters = min(n_clusters, len(members))
    if n_clusters == 1:
        return [members]
    member_points = points[members]
    split_index = len(members) * (n_clusters // 2) // n_clusters
    direction = member_points[0] - member_points[-1]
    for _ in range(_SPLIT_ROUNDS):
        # Sort for determinism: the order within each argpartition side depends on the CPU.
        low, high = map(
            np.sort,
            np.split(
                np.argpartition(member_points @ direction, split_index), [split_index]
            ),
        )
        direction = member_points[high].mean(axis=0) - member_points[low].mean(axis=0)
    return [
        *_bisect_balanced(points, members[low], n_clusters // 2),
        *_bisect_balanced(points, members[high], n_clusters - n_clusters // 2),
    ]


def _compute_mean_directions(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the L2-normalized mean of each non-empty cluster."""
    order = np.argsort(labels, kind="stable")
    sums = np.add.reduceat(points[order], np.flatnonzero(is_run_start(labels[order])))
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), _EPSILON)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids and their distances, nearest first.

    Ties are broken by the lowest centroid index.
    """
    shape = len(points), min(k, len(centroids))
    nearest_ids = np.zeros(shape, np.int64)
    dot_products = np.zeros(shape)
    for batch in slice_by_count(
        len(points), _DISTANCES_PER_BATCH // 8 // len(centroids)
    ):
        scores = points[batch] @ centroids.T
        row_indices = np.arange(len(scores))
        for rank in range(shape[1]):
            best_ids = nearest_ids[batch, rank] = scores.argmax(axis=1)
            dot_products[batch, rank], scores[row_indices, best_ids] = (
                scores[row_indices, best_ids],
                -np.inf,
            )
    return nearest_ids, _to_squared_distances(dot_products)


def _select_diverse_neighbours(
    centroids: np.ndarray,
    candidate_ids: np.ndarray,
    distances: np.ndarray,
    is_eligible: np.ndarray,
    most: int,
) -> np.ndarray:
    """Greedily select up to ``most`` eligible candidates per row, returning a boolean mask.

    A candidate is pruned if it is closer to an already selected centroid than to the row's point.
    """
    is_selected = np.zeros_like(is_eligible)
    for batch in slice_by_count(
        len(candidate_ids),
        _DISTANCES_PER_BATCH // (candidate_ids.shape[1] * centroids.shape[1]),
    ):
        candidates = centroids[candidate_ids[batch]]
        batch_selected = is_selected[batch]
        is_occluded = (
            _to_squared_distances(candidates @ candidates.swapaxes(1, 2))
            < distances[batch, :, None]
        )
        for rank in range(candidate_ids.shape[1]):
            can_select = ~(is_occluded[:, rank] & batch_selected).any(axis=1) & (
                batch_selected.sum(axis=1) < most
            )
            batch_selected[:, rank] = is_eligible[batch, rank] & can_select
    return is_selected


def _build_neighbour_graph(centroids: np.ndarray) -> np.ndarray:
    """Build a relative-neighbourhood graph per stride, plus a ring that ensures connectivity."""
    node_ids = np.arange(len(centroids))[:, None]
    links = [(node_ids + 1) % len(centroids)]
    for stride, degree in _LINKS_BY_STRIDE.items():
        candidate_ids, distances = _find_nearest_centroids(
            centroids, centroids[::stride], 3 * degree
        )
        candidate_ids *= stride
        sources, ranks = np.nonzero(
            _select_diverse_neighbours(
                centroids, candidate_ids, distances, candidate_ids != node_ids, degree
            )
        )
        links.append(np.repeat(node_ids, degree, axis=1))
        links[-1][sources, positions_in_run(sources)] = candidate_ids[sources, ranks]
    return np.hstack([*links, _find_reverse_links(centroids, np.hstack(links[1:]))])


def _find_reverse_links(centroids: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Return each centroid's nearest incoming neighbours, pruned for directional diversity."""
    node_ids = np.arange(len(centroids))
    reverse_links = np.repeat(node_ids[:, None], _MAX_REVERSE_LINKS, axis=1)

    def compute_paired_distances(
        left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        dot_products = np.zeros(len(left_ids))
        for batch in slice_by_count(
            len(left_ids), _DISTANCES_PER_BATCH // centroids.shape[1]
        ):
            dot_products[batch] = np.vecdot(
                centroids[left_ids[batch]], centroids[right_ids[batch]]
            )
        return _to_squared_distances(dot_products)

    sources, slot = np.nonzero(links != node_ids[:, None])
    targets = links[sources, slot]
    edge_lengths = compute_paired_distances(sources, targets)
    pending_edges = np.lexsort((edge_lengths, targets))
    for slot in range(_MAX_REVERSE_LINKS):
        shortest_edges = pending_edges[is_run_start(targets[pending_edges])]
        reverse_links[targets[shortest_edges], slot] = sources[shortest_edges]
        pending_edges = pending_edges[
            compute_paired_distances(
                sources[pending_edges], reverse_links[targets[pending_edges], slot]
            )
            > edge_lengths[pending_edges]
        ]
    return reverse_links
