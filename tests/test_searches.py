"""Tests for name matching, similarity search, sketches and sampling against brute-force results."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.brute_force import edit_distance, jaccard, read_surveys
from tests.support import (
    make_df,
    to_sorted_rows,
    read_stored_rows,
    make_surveys_df,
    table,
)
from vegloom.ecology import queries as ecology
from vegloom.ecology.sketches import (
    estimate_survey_counts_between,
    build_yearly_survey_sketches,
)
from vegloom.similarity.list_join import find_similar_lists
from vegloom.similarity.nearest import find_nearest_labelled_surveys
from vegloom.sources.tables import load_observations, load_table
from vegloom.spatial import queries as spatial
from vegloom.spatial.squares import draw_stratified_sample
from vegloom.taxonomy.matching import match_taxon_names


def _find_best_match(name: str, entries: list[str]) -> tuple:
    def normalize(text: str) -> str:
        return re.sub("[ \xa0]+", " ", text.lower()).strip(" ")

    candidates = (
        (
            entry != name,
            edit_distance(normalize(name), normalize(entry)),
            entry_id,
            entry,
        )
        for entry_id, entry in enumerate(entries, start=1)
    )
    is_inexact, distance, entry_id, entry = min(candidates)
    if distance > 2:
        return "none", None, None, None
    return (
        "near" if distance else "plain" if is_inexact else "exact",
        entry_id,
        entry,
        distance,
    )


def test_name_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)
    # Generate names from a small alphabet so that many pairs have a low edit distance.
    words = [
        "".join(rng.choices("abcAé🌿 \xa0", k=rng.randrange(11))) for _ in range(700)
    ]
    entries = [*words[:120], words[0]]
    names = {*words[100:], "", "x" * 3000}
    checklist = table(
        spark, "taxon_reference", [{"taxon_name": entry} for entry in entries]
    )
    matches = match_taxon_names(
        make_surveys_df(spark, {"A": names, "B": [None, *names]}), checklist
    )
    assert {row[0]: row[1:] for row in to_sorted_rows(matches)} == {
        name: (2, *_find_best_match(name, entries)) for name in names
    }


@pytest.mark.parametrize(("threshold", "depth"), [(0.5, 1), (0.7, 2), (0.8, 4), (1, 3)])
def test_similarity_join_finds_all_pairs_meeting_threshold(spark, threshold, depth):
    rng = random.Random(depth)
    base_lists = [
        rng.sample(range(300), size) for size in (1, 2, 5, 10, 12, 20, 40, 200)
    ]
    taxon_sets = [
        {
            *(taxon for taxon in base_list if rng.random() < 0.92),
            rng.choice([base_list[0], 300, 301]),
        }
        for base_list in base_lists * 15
    ]
    rows = [(list_id, sorted(taxa)) for list_id, taxa in enumerate(taxon_sets)]
    lists_df = make_df(spark, "list_id bigint, columns array<int>", rows)
    pairs = find_similar_lists(lists_df, threshold, depth).collect()
    assert sorted((*sorted(pair[:2]), pair.n_shared) for pair in pairs) == [
        (a, b, len(taxon_sets[a] & taxon_sets[b]))
        for a, b in combinations(range(len(taxon_sets)), 2)
        if jaccard(taxon_sets[a], taxon_sets[b]) >= threshold
    ]


@pytest.mark.parametrize(("stretch", "share"), [(100_000, 1 - 1e-9), (60, 0.9)])
def test_approximate_neighbours_score_close_to_exact_neighbours(
    spark, data_dir, stretch, share
):
    surveys = read_surveys(data_dir)
    labelled_taxon_sets = [survey.taxa for survey in surveys.values() if survey.habitat]
    top_scores = {
        name: sorted(
            filter(None, (jaccard(survey.taxa, other) for other in labelled_taxon_sets))
        )[-5:]
        for name, survey in surveys.items()
        if not survey.habitat
    }
    inputs = load_observations(spark, data_dir), load_table(
        spark, data_dir, "habitat_labels"
    )
    rows = find_nearest_labelled_surveys(*inputs, stretch_surveys=stretch).collect()

    neighbour_counts = Counter()
    for row in sorted(rows, key=lambda row: (-row.jaccard, row.neighbour)):
        neighbour_counts[row.survey] += 1
        assert row.neighbour_pos == neighbour_counts[row.survey]
        assert row.habitat == surveys[row.neighbour].habitat
        assert row.jaccard == jaccard(
            surveys[row.survey].taxa, surveys[row.neighbour].taxa
        )
    assert len({(row.survey, row.neighbour) for row in rows}) == len(rows)
    assert neighbour_counts == Counter(
        {name: len(scores) for name, scores in top_scores.items()}
    )
    assert sum(row.jaccard for row in rows) >= share * sum(
        map(sum, top_scores.values())
    )


def test_approx_survey_counts_are_within_tolerance(spark, data_dir):
    surveys_by_taxon_year = defaultdict(lambda: defaultdict(set))
    for row in read_stored_rows(data_dir, "observations"):
        if None not in (row["lb_nom"], row["numero_releve"], row["date_min"]):
            surveys_by_taxon_year[row["lb_nom"]][row["date_min"].year].add(
                row["numero_releve"]
            )
    rows = ecology.approx_taxon_survey_counts(spark, data_dir).collect()
    assert len(rows) == sum(map(len, surveys_by_taxon_year.values()))
    for taxon, year, yearly_count, cumulative_count in rows:
        cumulative_surveys = set().union(
            *(
                survey_ids
                for y, survey_ids in surveys_by_taxon_year[taxon].items()
                if y <= year
            )
        )
        assert yearly_count == pytest.approx(
            len(surveys_by_taxon_year[taxon][year]), rel=0.05, abs=1
        )
        assert cumulative_count == pytest.approx(
            len(cumulative_surveys), rel=0.05, abs=1
        )


def test_sketches_have_bounded_size_and_merge_across_years(spark):
    observations = spark.range(300_000).selectExpr(
        "'Poa' AS lb_nom",
        "string(id % 150000) AS numero_releve",
        "make_date(2020 + id div 100000, 1, 1) AS date_min",
    )
    sketches = build_yearly_survey_sketches(observations)
    assert max(len(row.sketch) for row in sketches.collect()) < 17_000
    assert estimate_survey_counts_between(sketches, 2020, 2021).first()[
        1
    ] == pytest.approx(150_000, 0.03)


def test_altitude_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    altitudes = defaultdict(list)
    for survey in read_surveys(data_dir).values():
        for taxon in survey.taxa if survey.altitude is not None else ():
            altitudes[taxon].append(survey.altitude)
    rows = ecology.approx_altitude_quantiles(spark, data_dir).collect()
    assert sorted(row.taxon for row in rows) == sorted(altitudes)
    for row in rows:
        sorted_altitudes = sorted(altitudes[row.taxon])
        assert (row.n_surveys, row.lowest, row.highest) == (
            len(sorted_altitudes),
            sorted_altitudes[0],
            sorted_altitudes[-1],
        )
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert value in sorted_altitudes
            assert (
                bisect_left(sorted_altitudes, value) / len(sorted_altitudes)
                <= quantile + 0.01
            )
            assert (
                bisect_right(sorted_altitudes, value) / len(sorted_altitudes)
                >= quantile - 0.01
            )


def test_stratified_sample_draws_up_to_three_surveys_per_group(spark, data_dir):
    square_by_survey = {
        row["numero_releve"]: (row["x_m"] // 10_000, row["y_m"] // 10_000)
        for row in read_stored_rows(data_dir, "survey_locations")
        if None not in (row["x_m"], row["y_m"])
    }
    groups = defaultdict(set)
    for name, survey in read_surveys(data_dir).items():
        if survey.habitat and name in square_by_survey:
            groups[*square_by_survey[name], survey.habitat].add(name)
    rows = to_sorted_rows(spatial.stratified_survey_sample(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(
        (*group, draw + 1)
        for group, names in groups.items()
        for draw in range(min(3, len(names)))
    )
    assert all(
        row[4] in groups[row[:3]] and row[5] == len(groups[row[:3]]) for row in rows
    )
    assert len({row[4] for row in rows}) == len(rows)


def test_stratified_sample_is_unbiased_and_deterministic_per_seed(spark):
    surveys = spark.range(6000).selectExpr("id", "concat('S', id) AS numero_releve")
    observations = surveys.selectExpr(
        "numero_releve",
        "explode(sequence(0, id % 6 * 5)) AS src_seq",
        "'Poa' AS lb_nom",
    ).unionByName(table(spark, "observations", []), allowMissingColumns=True)
    locations = surveys.selectExpr(
        "*", "id AS location_id", "id div 6 * 10000 AS x_m", "0 AS y_m"
    )
    labels = surveys.selectExpr("*", "id AS label_id", "'fen' AS habitat_code")

    def draw_sample(df, seed):
        return to_sorted_rows(draw_stratified_sample(df, locations, labels, seed=seed))

    sample = draw_sample(observations, 1)
    assert (
        sample
        == draw_sample(observations.repartition(5), 1)
        != draw_sample(observations, 2)
    )
    counts_by_position = Counter(int(row[4][1:]) % 6 for row in sample)
    assert all(440 < counts_by_position[position] < 560 for position in range(6))
