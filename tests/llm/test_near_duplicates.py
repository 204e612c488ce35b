"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import itertools
import random
import string
from unittest.mock import Mock

import pyarrow.parquet as pq

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    make_doc_rows,
    generate_text,
    split_words,
)
from tests.support import make_df
from vegloom.llm import near_duplicates, queries
from vegloom.llm.minhash import MinHash
from vegloom.llm.near_duplicates import find_near_duplicate_groups
from vegloom.llm.stars import connected_components

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _get_shingles(text, shingle_words):
    words = split_words((text or "").translate(_ASCII_LOWER_TABLE))
    return {
        tuple(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words, 0) + 1)
    } - {()}


def _find_component_roots(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def _brute_force_groups(rows, shingle_words):
    shingle_sets = [
        (doc_id, _get_shingles(text, shingle_words)) for doc_id, text, *_ in rows
    ]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    roots = _find_component_roots(
        (a, b)
        for (a, x), (b, y) in itertools.combinations(valid_sets, 2)
        if 100 * len(x & y) >= 80 * (len(x) + len(y) - len(x & y))
    )
    return to_sorted_tuples(
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    )


def _edited(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_connected_components_labels_chains_and_hubs_with_min_node(spark):
    chain = random.Random(0).sample(range(-20, 20), 24)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 51),
    ]
    result = connected_components(
        make_df(spark, "a long, b long", [*edges, (51, 50), (60, 60)])
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        item for item in _find_component_roots(edges).items() if item[0] != item[1]
    )


def test_lsh_false_negative_rate_is_negligible_at_threshold():
    for minhash in (
        MinHash(),
        MinHash(min_percent=50, band_rows=3),
        MinHash(min_percent=100),
    ):
        assert (
            1 - (minhash.min_percent / 100) ** minhash.band_rows
        ) ** minhash.bands <= 1e-6


def test_groups_match_brute_force_when_cluster_spans_many_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("vegloom.llm.near_duplicates._SAMPLE_ONE_IN", 3)
    rng = random.Random(1)
    words = [f"w{number}" for number in range(102)]
    cluster = [
        _edited(generate_text(1, 100), rng.randint(1, 7), rng) for _ in range(150)
    ]
    edit_chain = itertools.accumulate(
        [generate_text(2, 100), *[4] * 5], lambda t, n: _edited(t, n, rng)
    )
    at_threshold = [" ".join(words[:101]), " ".join(words[:81])]
    below_threshold = ["x" + " x".join(words), "x" + " x".join(words[:81])]
    case_variants = ["É a", "é a", "É  A\n", "ONE", "one one"]
    texts = [
        *cluster,
        *edit_chain,
        *at_threshold,
        *below_threshold,
        *case_variants,
        *[generate_text(3)] * 90,
    ]
    rng.shuffle(texts)
    rows = [
        *make_doc_rows(texts),
        *EDGE_CASE_ROWS,
        (900, generate_text(10_000), None),
        (901, generate_text(11_000), None),
    ]
    result = find_near_duplicate_groups(
        documents(spark, rows), MinHash(2), block_shingles=8_000
    )
    assert to_sorted_tuples(result) == _brute_force_groups(rows, 2)


def test_prunes_boilerplate_only_candidates_without_losing_matches(
    spark, as_if_large, monkeypatch
):
    family_tiles = near_duplicates._family_tiles
    remaining_tiles = near_duplicates._remaining_tiles
    # Disable the family heuristic so that every match must survive the pruning of its bucket.
    monkeypatch.setattr(
        near_duplicates, "_family_tiles", lambda g: family_tiles(g).limit(0)
    )
    monkeypatch.setattr(
        near_duplicates, "_remaining_tiles", spy := Mock(wraps=remaining_tiles)
    )
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", 0)
    pages = [
        f"{generate_text(0, 74)} {generate_text(seed, 30)}" for seed in range(1, 121)
    ]
    at_threshold = " ".join(pages[0].split()[:84])
    below_threshold = " ".join(pages[1].split()[:83])
    rows = make_doc_rows([*pages, at_threshold, below_threshold, f"{pages[2]} more"])

    result = to_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), block_shingles=4_000)
    )
    assert result == _brute_force_groups(rows, 5)
    assert {(row[0], row[2]) for row in result if not row[3]} == {(120, 0), (122, 2)}
    compared_ids = {
        row.doc_id for row in remaining_tiles(*spy.call_args.args).collect()
    }
    assert compared_ids <= {0, 2, 120, 121, 122}


def test_groups_match_brute_force_on_medium_dataset(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = list(zip(*table.to_pydict().values()))
    assert to_sorted_tuples(
        queries.near_duplicates(spark, medium_dir)
    ) == _brute_force_groups(rows, 2)
