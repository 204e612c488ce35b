"""Test approximate nearest neighbour search against brute-force pairwise scoring."""

import numpy as np
import pytest

from tests.llm.corpus import to_sorted_tuples, run_sql_on_table
from tests.llm.plain_searches import (
    EDGE_CASE_VECTORS,
    embeddings,
    make_labelled_rows,
    rank_exact_neighbours,
    compute_recall,
)
from tests.support import to_sorted_rows
from vegloom.llm import list_scan, neighbours, queries
from vegloom.llm.centroids import CentroidGraph
from vegloom.llm.neighbours import (
    IndexSettings,
    PostingIndex,
    PruningSettings,
    find_nearest_neighbours,
)
from vegloom.llm.vectors import prune_excess_duplicates
from vegloom.statements import load_sql


def _generate_clustered_vectors(count, width=16):
    """Generate unit vectors in 40 clusters, with a third of them in a single cluster."""
    rng = np.random.default_rng(count)
    cluster_ids = np.where(np.arange(count) % 3, rng.integers(40, size=count), 0)
    points = rng.normal(size=(40, width))[cluster_ids] + rng.normal(
        0, 0.3, (count, width)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _measure_recall(spark, rows, **options):
    df = embeddings(spark, rows)
    result = find_nearest_neighbours(df, df.where("vec_id % 20 = 0"), **options)
    return compute_recall(
        result, rank_exact_neighbours(rows, lambda vec_id: vec_id % 20 == 0)
    )


def test_posting_lists_are_balanced_and_only_boundary_vectors_are_replicated():
    points = _generate_clustered_vectors(12_000)
    graph = CentroidGraph.fit(points[::2], 150)
    point_idx, list_ids = graph.assign(points, ratio=1.2, most=3)
    distances = 2 - 2 * points @ graph.centroids.T
    assert np.bincount(list_ids).max() < 3 * len(list_ids) / 150
    assert set(np.bincount(point_idx)) == {1, 2, 3}
    assert set(zip(point_idx, list_ids)) >= set(enumerate(distances.argmin(axis=1)))
    assert (
        distances[point_idx, list_ids] <= 1.2 * distances.min(axis=1)[point_idx] + 1e-12
    ).all()


def test_graph_selects_lists_within_ratio_without_full_scan(monkeypatch):
    points = _generate_clustered_vectors(20_000)
    graph = CentroidGraph.fit(points[200:], 2000)
    query_vectors = points[:200]
    distance_counts = []
    original_distances = CentroidGraph.distances
    monkeypatch.setattr(
        CentroidGraph,
        "distances",
        lambda *args: distance_counts.append(len(args[2])) or original_distances(*args),
    )
    distances = 2 - 2 * query_vectors @ graph.centroids.T
    expected = set(
        zip(*np.nonzero(distances <= 1.5 * distances.min(axis=1, keepdims=True)))
    )
    actual = set(zip(*graph.select(query_vectors, ratio=1.5, rows=1)))
    assert len(actual & expected) > 0.98 * len(expected | actual)
    assert sum(distance_counts) < 0.2 * distances.size
    assert len(graph.select(query_vectors[:1], ratio=np.inf, rows=1)[1]) == len(
        graph.centroids
    )


@pytest.mark.parametrize("count", range(20_000, 20_004))
def test_graph_search_reaches_every_cluster(count):
    points = _generate_clustered_vectors(count)
    graph = CentroidGraph.fit(points[2000:], 2000)
    query_vectors = points[:2000]
    _, list_ids = graph.select(query_vectors, ratio=1, rows=1)
    assert (
        graph.distances(query_vectors, list_ids)
        < 2 * graph.all_distances(query_vectors).min(axis=1)
    ).all()


@pytest.mark.parametrize(("n_lists", "base_rank"), [(500, 4), (500, 50), (3, 16)])
def test_ratio_is_relative_to_centroid_at_base_rank(n_lists, base_rank):
    points = _generate_clustered_vectors(5000)
    graph = CentroidGraph.fit(points[100:], n_lists)
    query_vectors = points[:100]
    distances = 2 - 2 * query_vectors @ graph.centroids.T
    base_distances = np.sort(distances, axis=1)[:, :base_rank].max(
        axis=1, keepdims=True
    )
    expected = set(zip(*np.nonzero(distances <= 1.2 * base_distances)))
    actual = set(
        zip(*graph.select(query_vectors, ratio=1.2, rows=1, base_rank=base_rank))
    )
    assert len(actual & expected) > 0.98 * len(expected | actual)


def test_calibrated_base_rank_improves_tail_recall_on_unclustered_data(
    spark, monkeypatch
):
    matrix = np.random.default_rng(0).normal(size=(8000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    ground_truth = np.argsort(-matrix[:400] @ matrix.T, axis=1)[:, 1:21]
    df = embeddings(spark, make_labelled_rows(matrix))
    index = PostingIndex.build(df)

    def measure_tail_recall():
        matches = index.search(df.where("vec_id < 400")).collect()
        hits = [
            row.query_id for row in matches if row.vec_id in ground_truth[row.query_id]
        ]
        return np.sort(np.bincount(hits, minlength=400))[:20].mean() / 20

    calibrated_recall = measure_tail_recall()
    monkeypatch.setattr(neighbours, "_BASE_RANKS", (1,))
    assert calibrated_recall > max(0.8, measure_tail_recall() + 0.05)


def test_scan_breaks_ties_by_smallest_id_despite_repeated_pruning(monkeypatch):
    monkeypatch.setattr(list_scan, "_PENDING_MATCHES", 0)
    candidates = list_scan.Vectors(
        np.arange(300)[::-1] // 2, np.tile(_generate_clustered_vectors(1), (300, 1))
    )
    query_vectors = list_scan.Vectors(
        np.array([1, 999]), _generate_clustered_vectors(2)
    )
    inverted_lists = [
        (np.arange(2), np.arange(start, start + 100)) for start in (0, 50, 100, 200)
    ]
    _, candidate_idx, _ = list_scan.scan_inverted_lists(
        query_vectors, candidates, inverted_lists, k=3
    )
    assert candidates.ids[candidate_idx].tolist() == [0, 2, 3, 0, 1, 2]


@pytest.mark.parametrize("shape", ["topics", "no structure", "unequal lengths"])
def test_recall_target_is_met_on_held_out_queries(spark, shape):
    rng = np.random.default_rng(0)
    matrix = (
        rng.normal(size=(3000, 16))
        if shape == "no structure"
        else _generate_clustered_vectors(3000)
    )
    if shape == "unequal lengths":
        matrix *= rng.lognormal(0, 1, (3000, 1))
    settings = IndexSettings(list_rows=16, sample_values=16 * 1500, trial_queries=50)
    assert _measure_recall(spark, make_labelled_rows(matrix), settings=settings) >= 0.9


def test_tiled_search_is_exact_at_full_recall_with_edge_cases_ties_and_duplicates(
    spark, as_if_large
):
    rows = make_labelled_rows(_generate_clustered_vectors(400))
    duplicate_vectors = [(1000 + n, rows[3][1], None) for n in range(300)]
    duplicate_id_rows = [*[rows[20]] * 300, (40, rows[7][1], 1)]
    settings = IndexSettings(list_rows=16, sample_values=16 * 200, tile_values=16 * 20)
    rows += [*duplicate_vectors, *duplicate_id_rows, *EDGE_CASE_VECTORS]
    assert _measure_recall(spark, rows, recall=1, settings=settings) == 1


def test_indexes_all_rows_and_returns_k_results_at_minimum_ratio(spark):
    rows = make_labelled_rows(_generate_clustered_vectors(1000))
    df = embeddings(spark, rows)
    index = PostingIndex.build(df, IndexSettings(list_rows=4, sample_values=16 * 800))
    assert index.postings.where("size(routes) > 0").count() == len(rows)
    result = index.search(df.where("vec_id < 30"), pruning=PruningSettings(ratio=1))
    assert (
        0.3
        < compute_recall(
            result, rank_exact_neighbours(rows, lambda vec_id: vec_id < 30)
        )
        < 1
    )


def test_pruning_keeps_lowest_distinct_ids_per_duplicate_group(spark):
    duplicates = [(vec_id, [1.0, 2.0], 0) for vec_id in [*range(10, 200), *[10] * 50]]
    other_rows = [
        (300, [1.0, 2.0], 1),
        *((vec_id, [3.0], 0) for vec_id in (400, 401, 402)),
    ]
    pruned_df = prune_excess_duplicates(
        embeddings(spark, duplicates + other_rows), ["label", "embedding"], 3
    )
    assert sorted(row.vec_id for row in pruned_df.collect()) == [
        10,
        11,
        12,
        300,
        400,
        401,
        402,
    ]


def test_saved_index_round_trips_and_finds_appended_rows(spark, tmp_path):
    # Norms in the second half are up to three times those of the vectors the index was fitted on.
    rows = make_labelled_rows(
        _generate_clustered_vectors(600) * np.linspace(-1, 3, 600).clip(1)[:, None]
    )
    original = PostingIndex.build(
        embeddings(spark, rows[:300]), IndexSettings(list_rows=16)
    )
    original.save(str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded.router.graph), vars(original.router.graph))
    assert loaded.settings == original.settings
    assert (
        loaded.postings.sort("vec_id").collect()
        == original.postings.sort("vec_id").collect()
    )

    extended = loaded.extended(embeddings(spark, [*rows[290:], *EDGE_CASE_VECTORS]))
    result = extended.search(embeddings(spark, rows[1::20]), recall=1)
    assert (
        compute_recall(
            result,
            rank_exact_neighbours([*rows, *EDGE_CASE_VECTORS], lambda i: i % 20 == 1),
        )
        == 1
    )
    with pytest.raises(ValueError, match="up to 16 components"):
        loaded.extended(
            embeddings(
                spark, make_labelled_rows(_generate_clustered_vectors(1, width=17))
            )
        )


def test_empty_index_can_be_saved_and_is_fitted_on_first_append(spark, tmp_path):
    PostingIndex.build(embeddings(spark, [])).save(str(tmp_path))
    loaded = PostingIndex.load(spark, str(tmp_path))
    assert (
        loaded.extended(
            embeddings(spark, make_labelled_rows(_generate_clustered_vectors(5)))
        ).postings.count()
        == 5
    )


def test_result_is_independent_of_partitioning(spark):
    df = embeddings(
        spark, make_labelled_rows(np.random.default_rng(0).normal(size=(600, 16)))
    )
    original_result, repartitioned_result = (
        to_sorted_tuples(
            find_nearest_neighbours(input_df, input_df.where("vec_id < 30"), recall=0.7)
        )
        for input_df in (df, df.repartition(7))
    )
    assert original_result == repartitioned_result


def test_returns_all_candidates_when_fewer_than_k(spark):
    assert (
        _measure_recall(
            spark,
            [*make_labelled_rows(_generate_clustered_vectors(5)), *EDGE_CASE_VECTORS],
        )
        == 1
    )


@pytest.mark.parametrize(("n_rows", "n_queries"), [(0, 3), (3, 0), (1, 1)])
def test_returns_empty_result_without_candidates_or_queries(spark, n_rows, n_queries):
    candidates_df, queries_df = (
        embeddings(spark, make_labelled_rows(_generate_clustered_vectors(3))[:n])
        for n in (n_rows, n_queries)
    )
    result = find_nearest_neighbours(candidates_df, queries_df)
    assert (
        result.columns == ["query_id", "rank", "vec_id", "score"]
        and result.collect() == []
    )


def test_job_has_high_recall_against_exact_reference_sql(spark, small_dir):
    key_columns = ["query_id", "vec_id"]
    expected = to_sorted_rows(
        run_sql_on_table(small_dir, "embeddings", load_sql("exact_neighbours")).select(
            key_columns
        )
    )
    actual = to_sorted_rows(
        queries.approximate_neighbours(spark, small_dir).select(key_columns)
    )
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.95 * len(expected)
