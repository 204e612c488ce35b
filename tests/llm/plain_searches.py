"""Brute-force reference implementations of the three searches, and synthetic test vectors."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that the searches use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score rank vector routes shard lists group block low high n form root gram".split()
)
EDGE_CASE_VECTORS = [
    (-20, None, 1),
    (-40, [], 1),
    (-60, [0.0] * 16, 2),
    (-80, [0.5, None, 0.5], 1),
    (-100, [0.5, math.nan], 1),
    (-120, [math.inf, 0.5], 2),
    (-140, [0.25, -0.5, 0.75], 2),
    (-160, [0.125] * 16, None),
    (-180, [0.125] * 16, 77),
    (None, [0.25] * 16, 1),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each column name that the searches use."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(vec_id, embedding, label)`` rows, plus the conflicting columns."""
    schema = "vec_id long, embedding array<float>, label int"
    return with_conflicting_columns(make_df(spark, schema, rows))


def make_labelled_rows(matrix: np.ndarray, n_labels: int = 4) -> list[tuple]:
    """Build one row per vector, with sequential ids starting at 0 and round-robin labels."""
    vectors = matrix.astype(np.float32).tolist()
    return [
        (vec_id, vector, vec_id % n_labels) for vec_id, vector in enumerate(vectors)
    ]


def find_one_edit_pairs(words: Iterable[str]) -> set[tuple[str, str]]:
    """Find all word pairs at edit distance 1, in both orders, by enumerating every edit."""
    words = set(words)
    alphabet, pairs = set("".join(words)), set()
    for word in words:
        for i in range(len(word)):
            for replacement in ("", *alphabet):
                if (
                    edited := word[:i] + replacement + word[i + 1 :]
                ) in words and edited != word:
                    pairs |= {(word, edited), (edited, word)}
    return pairs


def compute_spelling_groups(
    occurrences: Iterable[str], min_length=5, min_count=3
) -> list[tuple]:
    """Return ``(word, form, root, n, n_near, form_n)`` for each word that meets both minimums."""
    all_counts = Counter(filter(None, occurrences)).items()
    counts = {
        word: n for word, n in all_counts if len(word) >= min_length and n >= min_count
    }
    neighbours = defaultdict(list)
    for word, other in find_one_edit_pairs(counts):
        neighbours[word].append(other)
    top_neighbours = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbours.items()
    }
    forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]


def _is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def hard_negatives(
    rows: Iterable[tuple], is_anchor: Callable[[int], bool]
) -> list[tuple]:
    """Mine up to five positives per anchor and ten negatives per positive, using integer scores."""
    quantized = defaultdict(list)
    for vec_id, vector, label in rows:
        if None not in (vec_id, label) and _is_finite(vector):
            quantized[vec_id].append((label, [math.floor(256 * x) for x in vector]))
    quantized, triplets = {
        vec_id: min(versions) for vec_id, versions in quantized.items()
    }, []
    for anchor in filter(is_anchor, quantized):
        anchor_label, anchor_vector = quantized[anchor]
        scores = {
            i: sum(x * y for x, y in zip(anchor_vector, vector))
            for i, (_, vector) in quantized.items()
        }
        ranked = sorted(quantized.keys() - {anchor}, key=lambda i: (-scores[i], i))
        candidates = [i for i in ranked if quantized[i][0] != anchor_label]
        for positive in [i for i in ranked if quantized[i][0] == anchor_label][:5]:
            positive_score = scores[positive]
            negatives = [
                i
                for i in candidates
                if 30 * positive_score <= 100 * scores[i] <= 90 * positive_score
            ][:10]
            triplets += [
                (anchor, positive, rank, i, positive_score, scores[i])
                for rank, i in enumerate(negatives, 1)
            ]
    return triplets


def rank_exact_neighbours(
    rows: Iterable[tuple], is_query: Callable[[int], bool]
) -> dict[int, dict]:
    """Return each query's score against every other id, ordered from nearest to farthest."""
    valid_rows = [
        (i, v) for i, v, *_ in rows if i is not None and _is_finite(v) and any(v)
    ]
    scores_by_query = defaultdict(dict)
    for query, query_vector in valid_rows:
        for candidate, vector in valid_rows if is_query(query) else ():
            if candidate != query:
                score = math.fsum(x * y for x, y in zip(query_vector, vector))
                scores_by_query[query][candidate] = max(
                    score, scores_by_query[query].get(candidate, -math.inf)
                )
    return {
        query: dict(sorted(scores.items(), key=lambda pair: (-pair[1], pair[0])))
        for query, scores in scores_by_query.items()
    }


def compute_recall(
    result: DataFrame, ground_truth: dict[int, dict], k: int = 20
) -> float:
    """Return recall@k, asserting that the result is complete, sorted and has exact scores."""
    matches_by_query = defaultdict(list)
    for row in result.orderBy("rank").collect():
        assert math.isclose(
            row.score, ground_truth[row.query_id][row.vec_id], abs_tol=1e-12
        )
        matches_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(matches_by_query[row.query_id])
    assert matches_by_query.keys() == ground_truth.keys()
    hits = total = 0
    for query, matches in matches_by_query.items():
        expected_ids = list(ground_truth[query])[:k]
        actual_ids = {vec_id for _, vec_id in matches}
        assert matches == sorted(matches) and len(matches) == len(actual_ids) == len(
            expected_ids
        )
        hits = hits + len(actual_ids.intersection(expected_ids))
        total = total + len(expected_ids)
    return hits / total
