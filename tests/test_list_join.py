"""Tests for the shuffle behaviour of the taxon list similarity join."""

import re
from itertools import combinations

from tests.brute_force import jaccard
from tests.support import make_df, get_query_plan
from vegloom.distributed.staging import stage
from vegloom.similarity import list_join


def test_tiled_join_shuffles_by_stem_not_key_and_finds_all_pairs(
    spark, as_if_large, monkeypatch
):
    def stage_spy(pairs_df):
        plans.append(get_query_plan(pairs_df, "simple"))
        return stage(pairs_df)

    plans = []
    taxon_sets = [set(range(n % 5, 20 + n)) - {n % 7, n % 11} for n in range(30)]
    monkeypatch.setattr(list_join, "stage", stage_spy)
    monkeypatch.setattr(list_join, "_LISTS_PER_TASK", 8)
    lists_df = make_df(
        spark, "list_id bigint, columns array<int>", enumerate(map(sorted, taxon_sets))
    )
    similar_pairs = list_join.find_similar_lists(lists_df, 0.7, depth=4).collect()

    shuffle_keys = set(re.findall(r"Exchange hashpartitioning\((.*?)\)", plans[0]))
    assert any("stem#" in columns for columns in shuffle_keys)
    assert not any("key#" in columns for columns in shuffle_keys)
    assert sorted(tuple(sorted(pair[:2])) for pair in similar_pairs) == [
        (a, b)
        for a, b in combinations(range(30), 2)
        if jaccard(taxon_sets[a], taxon_sets[b]) >= 0.7
    ]
