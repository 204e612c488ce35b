"""Tests for rolling up survey counts through the checklist hierarchy."""

from tests.support import make_df, get_query_plan, to_sorted_rows, make_surveys_df
from vegloom.taxonomy.checklist import taxonomy_survey_counts


def test_counts_surveys_without_count_distinct(spark):
    checklist = make_df(
        spark,
        "taxon_id bigint, taxon_name string, taxon_rank string, parent_id bigint",
        [
            (1, "Poa", "genus", None),
            (2, "Poa annua", "species", 1),
            (3, "Poa laxa", "species", 1),
        ],
    )
    taxa_by_survey = {
        "A": ["Poa annua", "Poa laxa", "Poa"],
        "B": ["Poa laxa", "Poa laxa"],
        "C": ["Zea"],
    }
    counts_df = taxonomy_survey_counts(
        make_surveys_df(spark, taxa_by_survey), checklist
    )
    assert "count(distinct" not in get_query_plan(counts_df)
    actual = to_sorted_rows(counts_df.select("taxon_id", "n_names", "n_surveys"))
    assert actual == [(1, 3, 2), (2, 1, 1), (3, 1, 2)]
