"""Tests for ordinations and the two-way indicator table on data with known structure."""

import numpy as np
import pytest

from tests.brute_force import build_dense_matrix, read_surveys
from tests.support import make_observation, to_sorted_rows, make_surveys_df, table
from vegloom.models import queries
from vegloom.models.ordination import correspondence_ordination, detrended_ordination
from vegloom.models.two_way import two_way_indicator_table
from vegloom.operators.axes import survey_axis, taxon_axis
from vegloom.operators.grid import report_entries, report_tables
from vegloom.operators.records import survey_cells
from vegloom.sources.tables import load_observations


def test_first_axis_solves_eigenproblem(spark, data_dir):
    surveys = read_surveys(data_dir)
    full_matrix, all_taxa = build_dense_matrix(surveys)
    taxon_mask = full_matrix.sum(axis=0) >= 5
    survey_mask = full_matrix[:, taxon_mask].any(axis=1)
    matrix = full_matrix[survey_mask][:, taxon_mask]
    row_sums = matrix.sum(axis=1)
    col_sums = matrix.sum(axis=0)
    expected_eigenvalue = (
        np.linalg.svd(matrix / np.sqrt(np.outer(row_sums, col_sums)), compute_uv=False)[
            1
        ]
        ** 2
    )

    rows = queries.correspondence_ordination(spark, data_dir).collect()
    scores = {(row.kind, row.name): row.score for row in rows}
    survey_scores = np.array(
        [
            scores["survey", name]
            for name, included in zip(surveys, survey_mask)
            if included
        ]
    )
    taxon_scores = np.array(
        [
            scores["taxon", name]
            for name, included in zip(all_taxa, taxon_mask)
            if included
        ]
    )
    (eigenvalue,) = {row.eigenvalue for row in rows}

    assert len(rows) == sum(matrix.shape)
    assert eigenvalue == pytest.approx(expected_eigenvalue, rel=0.01)
    moments = np.average([taxon_scores, taxon_scores**2], axis=1, weights=col_sums)
    np.testing.assert_allclose(moments, [0, 1], atol=0.01)
    np.testing.assert_allclose(
        matrix @ taxon_scores / row_sums, survey_scores, atol=0.01
    )
    np.testing.assert_allclose(
        survey_scores @ matrix / col_sums, eigenvalue * taxon_scores, atol=0.01
    )


@pytest.mark.parametrize(
    ("kinds", "eigenvalues"),
    [(["a"], []), (["ab"], [0]), (["ab", "yz"], [1])],
    ids=["one taxon", "equal surveys", "nothing in common"],
)
def test_correspondence_ordination_handles_degenerate_input(spark, kinds, eigenvalues):
    taxa_by_survey = {
        f"{taxa} {replicate}": taxa for taxa in kinds for replicate in range(5)
    }
    rows = correspondence_ordination(make_surveys_df(spark, taxa_by_survey)).collect()
    assert list({row.eigenvalue for row in rows}) == pytest.approx(
        eigenvalues, abs=1e-9
    )
    assert np.isfinite([row.score for row in rows]).all()


@pytest.mark.parametrize("seed", range(5))
def test_detrending_recovers_two_gradients_and_their_lengths(spark, seed):
    rng = np.random.default_rng(seed)
    lengths = np.array([12, 4])
    sites = rng.uniform(0, lengths, (400, 2))
    optima = rng.uniform(-2, lengths + 2, (500, 2))
    probabilities = np.exp(-((sites[:, None] - optima) ** 2).sum(axis=2) / 2)
    presence = rng.random(probabilities.shape) < probabilities
    taxa_by_survey = {
        f"{site:03}": map(str, np.flatnonzero(row)) for site, row in enumerate(presence)
    }

    ordination_pdf = detrended_ordination(
        make_surveys_df(spark, taxa_by_survey), n_axes=2
    ).toPandas()
    surveys = ordination_pdf[ordination_pdf.kind == "survey"]
    scores = surveys.pivot(index="name", columns="axis", values="score").to_numpy()
    axes = surveys.groupby("axis").first()

    def abs_correlation(x, y) -> float:
        return abs(np.corrcoef(x, y)[0, 1])

    assert abs_correlation(scores[:, 0], sites[:, 0]) > 0.98
    assert abs_correlation(scores[:, 1], sites[:, 1]) > 0.85
    assert abs_correlation(scores[:, 1], (sites[:, 0] - 6) ** 2) < 0.2
    np.testing.assert_allclose(
        [scores.min(axis=0), scores.max(axis=0)], [[0, 0], axes.score_range]
    )
    np.testing.assert_allclose(axes.gradient_length, lengths, rtol=0.15)


def test_detrended_survey_scores_equal_mean_of_taxon_scores(spark, awkward_dir):
    ordination_pdf = queries.detrended_ordination(spark, awkward_dir).toPandas()
    scores = ordination_pdf.pivot(
        index=["kind", "name"], columns="axis", values="score"
    )
    assert list(scores.columns) == [1, 2, 3, 4] and np.isfinite(scores).all(axis=None)
    surveys = read_surveys(awkward_dir)
    is_passive = ordination_pdf.groupby(["kind", "name"]).passive.all()
    assert set(scores.loc["survey"].index) == surveys.keys()
    assert set(scores.loc["taxon"].index) == set().union(
        *(s.taxa for s in surveys.values())
    )
    active_surveys, active_taxa = (
        scores[~is_passive].loc[kind] for kind in ("survey", "taxon")
    )
    for name, actual in active_surveys.iterrows():
        np.testing.assert_allclose(
            actual,
            active_taxa[active_taxa.index.isin(surveys[name].taxa)].mean(),
            atol=1e-9,
        )
    for name, actual in scores[is_passive].loc["taxon"].iterrows():
        if surveys_with_taxon := [
            survey for survey in active_surveys.index if name in surveys[survey].taxa
        ]:
            np.testing.assert_allclose(
                actual, active_surveys.loc[surveys_with_taxon].mean(), atol=1e-9
            )


@pytest.mark.parametrize(
    "kinds", [["a"], ["ab"], ["ab", "yz"], ["a", "b", "c"]], ids="/".join
)
def test_detrending_and_two_way_table_handle_degenerate_input(spark, kinds):
    taxa_by_survey = {
        f"{taxa} {replicate}": taxa for taxa in kinds for replicate in range(5)
    }
    observations = make_surveys_df(spark, taxa_by_survey)
    assert np.isfinite(
        [row.score for row in detrended_ordination(observations).collect()]
    ).all()
    group_sizes = (
        two_way_indicator_table(observations).surveys.groupBy("survey_group").count()
    )
    assert [size for _, size in group_sizes.collect()] == [5] * len(kinds)


def test_two_way_table_separates_nested_communities(spark):
    communities = {
        "bog": "WXYZabc!",
        "fen": "WXYZdef!",
        "dune": "STUVghi!",
        "heath": "STUVjkl!",
    }
    taxa_by_survey = {
        f"{replicate} {community}": taxa
        for replicate in range(6)
        for community, taxa in communities.items()
    }
    observations = make_surveys_df(spark, taxa_by_survey)
    result = two_way_indicator_table(observations)

    surveys = result.surveys.orderBy("survey_pos").collect()
    community_groups = {row.survey.split()[1]: row.survey_group for row in surveys}
    assert [row.survey_group for row in surveys] == sorted(
        [*community_groups.values()] * 6
    )
    assert sorted(community_groups.values()) == ["*00", "*01", "*10", "*11"]
    assert community_groups["bog"][:2] == community_groups["fen"][:2]
    taxon_groups = {row.taxon: row.taxon_group for row in result.taxa.collect()}
    assert (taxon_groups["!"], taxon_groups["W"], taxon_groups["a"]) == (
        "*",
        community_groups["bog"][:2],
        community_groups["bog"],
    )

    root_indicators = result.indicators.where("group = '*'").collect()
    for community, taxa in communities.items():
        is_right_branch = (
            sum(row.sign for row in root_indicators if row.taxon in taxa)
            >= root_indicators[0].threshold
        )
        assert is_right_branch == (community_groups[community][1] == "1")

    report = report_entries(result.rearrange(report_tables(observations)))
    survey_number_entries = report.where("row_pos = 1").orderBy("survey_pos").collect()
    assert [row.value for row in survey_number_entries] == [
        row.survey for row in surveys
    ]


def test_two_way_table_splits_communities_differing_only_in_cover(spark):
    covers = {"wet": "5511", "dry": "1155"}
    rows = [
        make_observation(f"{community} {replicate}", taxon, cover)
        for community in covers
        for replicate in range(6)
        for taxon, cover in zip("abcd", covers[community])
    ]
    surveys = two_way_indicator_table(
        table(spark, "observations", rows), 1
    ).surveys.collect()
    groups = {(row.survey[:3], row.survey_group) for row in surveys}
    assert sorted(group for _, group in groups) == ["*0", "*1"]


def test_two_way_table_preserves_all_cells_columns_and_rows(spark, awkward_dir):
    entries = queries.two_way_indicator_table(spark, awkward_dir)
    observations = load_observations(spark, awkward_dir)
    for build_axis, key_cols in (
        (survey_axis, ["survey"]),
        (taxon_axis, ["stratum", "taxon"]),
    ):
        distinct_keys = entries.select(key_cols).dropna().distinct()
        assert to_sorted_rows(distinct_keys) == to_sorted_rows(
            build_axis(observations).select(key_cols)
        )
    cells = survey_cells(observations)
    cell_cols = ["survey", "stratum", "taxon", "value"]
    cell_entries = entries.dropna(subset=["survey", "taxon"])
    assert to_sorted_rows(cell_entries.select(cell_cols)) == to_sorted_rows(
        cells.select(cell_cols)
    )
    position_pairs = to_sorted_rows(entries.select("survey_pos", "taxon_pos"))
    assert len(set(position_pairs)) == len(position_pairs)
    for positions in map(set, zip(*position_pairs)):
        assert positions - {None} == set(range(1, len(positions - {None}) + 1))
