"""Executor-side inverted list scan for nearest-neighbour search."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vegloom.llm.arrays import slice_by_count, is_run_start
from vegloom.llm.vectors import EPSILON, as_matrix, top_k_indices_per_group

_SCORES_PER_BATCH = 2**18
# Matches accumulate only when scores tie. They are pruned once the excess passes this limit.
_PENDING_MATCHES = 2**20


@dataclass(frozen=True)
class Vectors:
    """Vector ids and an embedding matrix with one row per id."""

    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> "Vectors":
        """Build from the ``vec_id`` and ``embedding`` columns of an Arrow table."""
        return cls(
            rows["vec_id"].to_numpy(),
            as_matrix(rows["embedding"].combine_chunks(), width),
        )


def scan_inverted_lists(
    queries: Vectors,
    rows: Vectors,
    lists: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(query, row, score)`` for each query's top ``k`` ids in the lists it probes.

    Self-matches are excluded. Each list is a pair of query indices and row indices. Matrix products
    are only used to select candidates, because their rounding depends on a row's position in the
    matrix.
    """
    max_norm = np.linalg.norm(rows.values, axis=1).max(initial=0)
    tolerance = EPSILON * max_norm * np.linalg.norm(queries.values, axis=1)
    # Track k + 1 scores because one of them may be the query's self-match.
    top_scores = np.full((len(queries.ids), k + 1), -np.inf)
    is_unseen = np.zeros(len(rows.ids), bool)
    is_unseen[np.unique(rows.ids, return_index=True)[1]] = True

    def prune_matches(matches: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query, row, score = map(np.concatenate, zip(*matches))
        is_candidate = score >= (top_scores[:, 0] - tolerance)[query]
        return _select_top_k(queries, rows, query[is_candidate], row[is_candidate], k)

    matches, n_pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))], 0
    for list_queries, list_rows in lists:
        list_vectors = rows.values[list_rows].T
        is_first_visit = is_unseen[list_rows]
        is_unseen[list_rows] = False
        for batch_slice in slice_by_count(
            len(list_queries), _SCORES_PER_BATCH // len(list_rows)
        ):
            batch = list_queries[batch_slice]
            scores = queries.values[batch] @ list_vectors
            merged_scores = np.hstack([top_scores[batch], scores[:, is_first_visit]])
            top_scores[batch] = np.partition(merged_scores, -k - 1, axis=1)[:, -k - 1 :]
            query, row = np.nonzero(
                scores >= (top_scores[batch, 0] - tolerance[batch])[:, None]
            )
            matches.append((batch[query], list_rows[row], scores[query, row]))
            n_pending += len(query)
            if n_pending > _PENDING_MATCHES + top_scores.size:
                matches, n_pending = [prune_matches(matches)], 0
    return prune_matches(matches)


def _select_top_k(
    queries: Vectors, rows: Vectors, query: np.ndarray, row: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    score, ids = np.zeros(len(query)), rows.ids[row]
    for batch in slice_by_count(len(query), _SCORES_PER_BATCH // rows.values.shape[1]):
        score[batch] = (queries.values[query[batch]] * rows.values[row[batch]]).sum(
            axis=1
        )
    order = np.lexsort((-score, ids, query))
    deduped = order[
        is_run_start(query[order], ids[order]) & (ids != queries.ids[query])[order]
    ]
    top_k = deduped[
        top_k_indices_per_group(query[deduped], score[deduped], ids[deduped], k)
    ]
    return query[top_k], row[top_k], score[top_k]
