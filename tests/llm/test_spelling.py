"""Test spelling variant grouping against a brute-force edit search. All words are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    run_sql_on_table,
)
from tests.llm.plain_searches import (
    find_one_edit_pairs,
    compute_spelling_groups,
    with_conflicting_columns,
)
from tests.support import assert_same_result, make_df
from vegloom.llm import queries
from vegloom.llm.grams import GramDictionary, Letters
from vegloom.llm.spelling import (
    GramIndexSettings,
    build_gram_dictionary,
    group_spellings,
    extract_words,
    find_similar_word_pairs,
)
from vegloom.statements import load_sql

WORDS = st.text("ab\0é😀", min_size=1, max_size=12)


def _generate_words(count, alphabet="aaabbcé😀", length_range=(1, 9)):
    rng = random.Random(count)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(*length_range)))
        for _ in range(count)
    )
    return sorted(set(words))


def _make_occurrences_df(spark, words):
    return with_conflicting_columns(make_df(spark, "word string", zip(words)))


def _make_vocabulary_df(spark, words):
    return make_df(spark, "word string, n long", ((word, 1) for word in words))


@settings(max_examples=400, deadline=None)
@given(
    WORDS,
    st.integers(0, 12),
    st.sampled_from(["", "a", "b"]),
    st.booleans(),
    st.randoms(),
)
def test_single_edit_affects_bounded_grams_and_preserves_a_rarest_gram(
    word, position, inserted, delete, rng
):
    words = pa.array(
        [word, word[:position] + inserted + word[position + delete :] or "a"]
    )
    min_length = rng.randint(1, 3)
    max_length = min_length + rng.randint(0, 3)
    frequent_fraction = rng.random()
    all_hashes = {
        int(h)
        for _, hashes in Letters.of(words, max_length).substrings(min_length)
        for h in hashes
    }
    frequent_grams = {
        gram: rng.randint(1, 3)
        for gram in sorted(all_hashes)
        if rng.random() < frequent_fraction
    }
    dictionary = GramDictionary(
        min_length, max_length, pd.Series(frequent_grams, dtype="int64")
    )
    grams = dictionary.decompose(words)
    original_grams, edited_grams = (set(grams.hashes[grams.word == i]) for i in (0, 1))
    assert (
        np.array(
            [len(original_grams - edited_grams), len(edited_grams - original_grams)]
        )
        <= grams.max_affected()
    ).all()

    rarest_grams = grams.rarest(grams.rank)
    assert (np.bincount(grams.word[rarest_grams]) <= grams.max_affected() + 1).all()
    assert max(Counter(grams.hashes[rarest_grams]).values()) == 2


def test_verification_accepts_exactly_the_pairs_one_edit_apart():
    words = sorted(_generate_words(300, "ab", (1, 7)), key=len)
    pairs = combinations(range(len(words)), 2)
    shorter_idx, longer_idx = np.array(
        [(a, b) for a, b in pairs if len(words[b]) - len(words[a]) < 2]
    ).T
    accepted = Letters.of(pa.array(words), 2).one_edit_apart(shorter_idx, longer_idx)
    expected_pairs = find_one_edit_pairs(words)
    assert accepted.tolist() == [
        (words[a], words[b]) in expected_pairs for a, b in zip(shorter_idx, longer_idx)
    ]


def test_frequent_substrings_get_longer_grams_and_dictionary_is_bounded(spark):
    vocabulary = _make_vocabulary_df(
        spark, [f"common{suffix}" for suffix in _generate_words(400, "uvwxyz", (4, 4))]
    )
    dictionary = build_gram_dictionary(vocabulary, GramIndexSettings(max_frequency=100))
    grams = dictionary.decompose(pa.array(["commonqrst"]))
    span_widths = (grams.high - grams.low).tolist()
    assert span_widths == [0, 1, 2, 3, 4, 5, 6, 6, 3, 3, 3, 2]
    assert (
        len(
            build_gram_dictionary(
                vocabulary, GramIndexSettings(max_frequency=1, max_grams=50)
            ).frequent
        )
        <= 50
    )


@pytest.mark.parametrize(
    "index",
    [
        GramIndexSettings(),
        GramIndexSettings(max_frequency=3),
        GramIndexSettings(shortest=1, longest=3, max_frequency=20, block_letters=400),
        GramIndexSettings(max_grams=1, block_letters=3000),
    ],
    ids=["default", "long grams", "tiles", "no dictionary"],
)
def test_finds_each_similar_pair_once_for_any_index_settings(spark, as_if_large, index):
    words = _generate_words(2500)
    pairs = to_sorted_tuples(
        find_similar_word_pairs(_make_vocabulary_df(spark, words), index).select(
            "word", "other"
        )
    )
    assert sorted([*pairs, *(pair[::-1] for pair in pairs)]) == sorted(
        find_one_edit_pairs(words)
    )


@pytest.mark.parametrize("min_length", [0, 5])
def test_groups_match_brute_force(spark, as_if_large, min_length):
    rng = random.Random(min_length)
    words = [
        word
        for word in _generate_words(900)
        for _ in range(int(rng.paretovariate(0.7)) % 200 + 1)
    ]
    words += [None, ""] * 4
    result = group_spellings(_make_occurrences_df(spark, words), min_length)
    assert to_sorted_tuples(result) == to_sorted_tuples(
        compute_spelling_groups(words, min_length)
    )


def test_long_chain_resolves_to_root_and_ties_break_lexicographically(spark):
    chain_counts = {"b" * step + "a" * (11 - step): 3 * 2**step for step in range(12)}
    tied_counts = {
        "melon": 3,
        "mélon": 6,
        "melons": 6,
        "meloz": 6,
        "lemon": 4,
        "lemons": 7,
    }
    result = group_spellings(
        _make_occurrences_df(spark, Counter(chain_counts | tied_counts).elements())
    )
    rows_by_word = {row.word: tuple(row)[1:] for row in result.collect()}
    assert {rows_by_word[word][1] for word in chain_counts} == {"b" * 11}
    assert rows_by_word["melon"] == ("melons", "melons", 3, 3, 6)
    assert rows_by_word["lemon"] == (None, "lemon", 4, 1, None)


def test_very_long_words_are_compared_without_truncation(spark):
    half = "z" * 150_000
    words = [half + half] * 6 + [f"{half}y{half}"] * 3 + [f"y{half}y{half[1:]}"] * 3
    result = group_spellings(_make_occurrences_df(spark, words))
    assert to_sorted_tuples(
        result.selectExpr("left(word, 1)", "n", "n_near", "length(root)")
    ) == [
        ("y", 3, 0, 300_001),
        ("z", 3, 1, 300_000),
        ("z", 6, 1, 300_000),
    ]


def test_extract_words_matches_latin_letters_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE d'Été, İß 2x×y_Āb", None),
        (None, "Same same", None),
        (3, None, None),
    ]
    words = ["École", "d", "Été", "ß", "x×y", "b"]
    expected = [*((1, word) for word in words), (None, "same"), (None, "same")]
    assert to_sorted_tuples(extract_words(documents(spark, rows))) == to_sorted_tuples(
        expected
    )


def test_groups_match_brute_force_on_edge_case_documents(spark):
    words_df = extract_words(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[0] != -7] * 3)
    )
    assert to_sorted_tuples(group_spellings(words_df)) == to_sorted_tuples(
        compute_spelling_groups(row.word for row in words_df.collect())
    )


def test_empty_input_returns_no_rows_and_dominance_allowing_cycles_raises(spark):
    assert group_spellings(_make_occurrences_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="circle"):
        group_spellings(_make_occurrences_df(spark, []), dominance=1)


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql_on_table(small_dir, "documents", load_sql("spelling_variants"))
    assert_same_result(queries.spelling_variants(spark, small_dir), expected)
