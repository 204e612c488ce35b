"""Tests for frequent taxon itemsets, checked against plain set intersections."""

import math
from collections import defaultdict

from tests.support import to_sorted_rows
from vegloom.ecology.associations import frequent_taxon_sets
from vegloom.operators.surveys import presences
from vegloom.sources.tables import load_observations


def _enumerate_frequent_itemsets(prefix, candidates, min_support):
    candidates = [
        (taxon, surveys) for taxon, surveys in candidates if len(surveys) >= min_support
    ]
    for index, (taxon, surveys) in enumerate(candidates):
        itemset = [*prefix, taxon]
        if prefix:
            yield "|".join(itemset), len(surveys)
        if len(itemset) < 4:
            yield from _enumerate_frequent_itemsets(
                itemset,
                [(t, s & surveys) for t, s in candidates[index + 1 :]],
                min_support,
            )


def test_itemset_counts_are_exact_without_collecting_to_driver(
    spark, medium_dir, as_if_large, monkeypatch
):
    observations = load_observations(spark, medium_dir)
    surveys_by_taxon = defaultdict(set)
    for survey, taxon in presences(observations).select("survey", "taxon").collect():
        surveys_by_taxon[taxon].add(survey)
    min_support = max(5, math.ceil(len(set().union(*surveys_by_taxon.values())) / 100))
    expected = sorted(
        _enumerate_frequent_itemsets([], sorted(surveys_by_taxon.items()), min_support)
    )

    monkeypatch.setattr("vegloom.ecology.associations._BLOCKS_PER_STRIPE", 1)
    with monkeypatch.context() as patch:
        patch.setattr(type(observations), "toArrow", None)
        itemsets_df = frequent_taxon_sets(observations)
    assert sorted(to_sorted_rows(itemsets_df.select("taxa", "n_surveys"))) == expected
    assert any(taxa.count("|") == 3 for taxa, _ in expected)
