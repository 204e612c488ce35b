"""Test hard negative mining against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_sorted_tuples, run_sql_on_table
from tests.llm.plain_searches import (
    EDGE_CASE_VECTORS,
    embeddings,
    hard_negatives,
    make_labelled_rows,
)
from tests.support import assert_same_result, get_query_plan
from vegloom.llm import queries
from vegloom.llm.negatives import MiningRules, mine_hard_negatives
from vegloom.llm.norm_index import NormIndex
from vegloom.statements import load_sql


def _assert_matches_brute_force(spark, rows, rules=MiningRules(), anchor_stride=20):
    result = mine_hard_negatives(
        embeddings(spark, rows), F.col("vec_id") % anchor_stride == 0, rules
    )
    expected = hard_negatives(rows, lambda vec_id: vec_id % anchor_stride == 0)
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)
    assert not [
        node for node in ("Cartesian", "NestedLoop") if node in get_query_plan(result)
    ]
    return expected


@pytest.mark.parametrize("band_width", [1, 3, 8, 40])
@pytest.mark.parametrize("share", [-0.2, 0, 0.3, 0.7, 5])
def test_threshold_join_returns_all_matching_pairs(band_width, share):
    rng = np.random.default_rng(band_width)
    vectors = rng.integers(-9, 10, (300, 20)) * (rng.random((300, 20)) < 0.4) * 1.0
    anchors = vectors[:25]
    allowed = rng.random((300, 25)) < 0.9
    norms = np.linalg.norm(anchors, axis=1)
    thresholds = np.floor(share * norms**2).astype(int)
    index = NormIndex(vectors, (thresholds / norms).min(), band_width)
    scores = vectors @ anchors.T
    row_idx, anchor_idx = np.nonzero(allowed & (scores >= thresholds))
    result = index.join(anchors, thresholds, allowed)
    np.testing.assert_array_equal(
        result, [row_idx, anchor_idx, scores[row_idx, anchor_idx]]
    )


def test_index_omits_dimensions_covered_by_suffix_bound():
    vectors = np.array([[1.0, 9, 2, 0], [0, 8, 7, 1], [1, 1, 1, 1], [6, 0, 0, 0]])
    index = NormIndex(vectors, reach=3, band_width=1)
    assert [postings.tolist() for postings in index.lists] == [[0, 1], [1], [3], []]


@pytest.mark.parametrize(
    "rules",
    [MiningRules(), MiningRules(steps=2, block_values=100, band_width=1)],
    ids=["default", "tiles"],
)
def test_matches_brute_force_with_edge_cases_ties_and_duplicates(
    spark, as_if_large, rules
):
    rng = np.random.default_rng(0)
    rows = make_labelled_rows(
        rng.normal(0, 0.25, (300, 16)) * rng.uniform(0.2, 2, (300, 1)), n_labels=7
    )
    duplicate_vectors = [(1000 + n, rows[3][1], n % 2) for n in range(150)]
    duplicate_id_rows = [*rows[:41], (40, rows[7][1], 9)]
    triplets = _assert_matches_brute_force(
        spark,
        [*rows, *duplicate_vectors, *duplicate_id_rows, *EDGE_CASE_VECTORS],
        rules,
    )
    assert len(triplets) > 900


def test_anchor_among_lowest_ids_of_duplicate_group_gets_all_positives(spark):
    duplicate_vectors = [(n, [1.0], 0) for n in range(40)] + [
        (n, [0.5], 1) for n in range(41, 60)
    ]
    rules = MiningRules(positives=3, negatives=2, steps=1)
    result = mine_hard_negatives(
        embeddings(spark, duplicate_vectors), F.col("vec_id") % 20 == 0, rules
    )
    positives = [(0, 1), (0, 2), (0, 3), (20, 0), (20, 1), (20, 2)]
    expected = [(*pair, negative) for pair in positives for negative in (41, 42)]
    assert to_sorted_tuples(
        result.select("anchor_id", "positive_id", "negative_id")
    ) == to_sorted_tuples(expected)


def test_score_ranges_are_inclusive_and_may_yield_few_or_no_negatives(spark):
    def make_vector(score):
        return [score / 256]

    same_label_rows = [
        (0, make_vector(1), 0),
        (1, make_vector(100), 0),
        (2, make_vector(0), 0),
        (3, make_vector(-10), 0),
    ]
    other_label_rows = [
        (10 + n, make_vector(score), 1)
        for n, score in enumerate([91, 90, 30, 29, 0, -5])
    ]
    assert _assert_matches_brute_force(
        spark, [*same_label_rows, *other_label_rows]
    ) == [
        (0, 1, 1, 11, 100, 90),
        (0, 1, 2, 12, 100, 30),
        (0, 2, 1, 14, 0, 0),
    ]


def test_scores_beyond_double_precision_are_exact_and_overflow_raises(spark):
    matrix = np.random.default_rng(1).normal(0, 1, (120, 8)) * [
        2e6,
        1e4,
        1,
        1,
        1,
        1,
        1,
        1,
    ]
    expected = _assert_matches_brute_force(
        spark, make_labelled_rows(matrix), MiningRules(steps=1)
    )
    assert any(row[-1] != int(float(row[-1])) for row in expected)
    with pytest.raises(ValueError, match="overflow"):
        mine_hard_negatives(
            embeddings(spark, make_labelled_rows(matrix * 1e20)), F.lit(True)
        )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_VECTORS[:2], make_labelled_rows(np.ones((9, 2)))[1:]]
)
def test_returns_empty_result_without_rows_positives_or_anchors(spark, rows):
    assert _assert_matches_brute_force(spark, rows) == []


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql_on_table(small_dir, "embeddings", load_sql("hard_negatives"))
    assert_same_result(queries.hard_negatives(spark, small_dir), expected)
