"""Tests for the survey report pipeline, from observations to published output."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HERB,
    UNSTRATIFIED,
    TREE,
    make_df,
    get_query_plan,
    make_observation,
    to_sorted_rows,
    make_surveys_df,
    table,
)
from tests.worked_example import SHEET, example
from vegloom.distributed.skew import get_target_parallelism
from vegloom.operators.axes import taxon_axis
from vegloom.operators.dense import densify_cells
from vegloom.operators.grid import (
    assemble_report,
    report_entries,
    report_tables,
    to_wide_format,
)
from vegloom.operators.header import survey_summary
from vegloom.operators.records import recode_abundance, survey_cells, taxon_records
from vegloom.plans.long_tables import load_long_tables, publish_long_tables
from vegloom.session import session_settings
from vegloom.sources.tables import (
    MissingColumnsError,
    prepare_observations,
    load_observations,
    read_observations,
)


def test_error_lists_all_missing_columns(spark, tmp_path):
    with pytest.raises(MissingColumnsError) as exc_info:
        publish_long_tables(
            example(spark).drop("lb_nom", "unique_id_sinp"), str(tmp_path)
        )
    assert exc_info.value.missing == ("unique_id_sinp", "lb_nom")
    assert not list(tmp_path.iterdir())


def test_report_is_unaffected_by_row_order_and_later_duplicates(spark, awkward_dir):
    observations = load_observations(spark, awkward_dir)
    duplicates = observations.where("src_seq < 5000").withColumn(
        "src_seq", F.lit(2**62 + 10_000) - F.col("src_seq")
    )
    with_duplicates = duplicates.unionByName(observations).repartition(7, "lb_nom")
    assert to_sorted_rows(
        report_entries(report_tables(with_duplicates))
    ) == to_sorted_rows(report_entries(report_tables(observations)))


def test_source_without_src_seq_is_ordered_by_given_columns(spark, tmp_path):
    keyed_df = example(spark).selectExpr("*", "src_seq div 4 AS a", "src_seq % 4 AS b")
    keyed_df.drop("src_seq").write.orc(str(tmp_path / "source"))
    observations = read_observations(
        spark, "orc", ["a", "b"], path=str(tmp_path / "source")
    )
    assert to_sorted_rows(observations) == to_sorted_rows(
        prepare_observations(example(spark))
    )


def test_taxa_sort_by_code_point_and_other_strata_by_their_taxa(spark):
    taxa_by_stratum = {
        "y": ["Carex", "Poa"],
        "z": ["Carex"],
        "b": ["Poa"],
        "": ["Poa"],
        None: ["Poa"],
        HERB: ["🌿", "Érica", "ｚ", "abies", "Zea"],
    }
    rows = [
        make_observation("R", taxon, "1", stratum)
        for stratum, taxa in taxa_by_stratum.items()
        for taxon in taxa
    ]
    axis = taxon_axis(table(spark, "observations", rows)).orderBy("taxon_pos").collect()
    assert [row.taxon for row in axis[:5]] == ["Zea", "abies", "Érica", "ｚ", "🌿"]
    assert [row.stratum for row in axis[5:]] == [UNSTRATIFIED, "z", "y", "y", "", "b"]


def test_attribute_string_formatting(spark):
    slopes = [4.0, float("nan"), 0.35, None, 1e7, 5e-4, -0.0, 0.0, 4.0]
    rows = [
        make_observation("R", None, pente=slope, surface=Decimal(25))
        for slope in slopes
    ]
    rows += [make_observation("R", None, exposition=text) for text in ("", "N;E", "n")]
    (summary,) = survey_summary(table(spark, "observations", rows)).collect()
    assert summary.pente == "4.0;0.35;1.0E7;5.0E-4;-0.0;0.0"
    assert (summary.surface, summary.exposition, summary.date_max) == (
        "25.00",
        ";N;E;n",
        "",
    )


def test_recode_abundance_accepts_custom_scale(spark):
    observations = table(
        spark,
        "observations",
        [make_observation("R", "Poa", label) for label in ("2a", "2b", "3")],
    )
    recoded = recode_abundance(taxon_records(observations), {"2a": "2.1", "2b": "2.5"})
    assert to_sorted_rows(recoded.select("code")) == [("2.1",), ("2.5",), ("3",)]


def test_dense_cells_match_matrix_with_custom_band_size(spark):
    tables = report_tables(example(spark))
    dense_rows = densify_cells(
        tables.cells, tables.taxa, tables.surveys, band_rows=2
    ).collect()
    assert sorted(
        (row.survey, row.stratum, row.taxon, row.value) for row in dense_rows
    ) == sorted(
        (survey, stratum, taxon, value)
        for stratum, taxon, *values in SHEET[6:]
        for survey, value in zip(SHEET[0][2:], values)
    )
    assert [row.taxon for row in dense_rows if row.observed and not row.value] == [
        "Fagus sylvatica"
    ]


@pytest.mark.parametrize(
    "broadcast_limit", ["10m", "-1"], ids=["small flora", "large flora"]
)
def test_dense_cells_are_balanced_across_partitions(spark, broadcast_limit):
    taxa_by_survey = {f"R{number}": [f"Poa {number % 30}"] for number in range(2000)}
    tables = report_tables(make_surveys_df(spark, taxa_by_survey))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        dense_df = densify_cells(tables.cells, tables.taxa, tables.surveys)
        rows = dense_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({(row.survey, row.taxon) for row in rows}) == len(rows) == 2000 * 30
    observed = [(row.survey, [row.taxon]) for row in rows if row.observed]
    assert sorted(observed) == sorted(taxa_by_survey.items())
    assert max(Counter(row.task for row in rows).values()) < 1.2 * len(
        rows
    ) / get_target_parallelism(spark)


def test_dense_tiles_are_built_and_exploded_without_extra_shuffle(spark):
    tables = report_tables(example(spark))
    plan = get_query_plan(
        densify_cells(tables.cells, tables.taxa, tables.surveys), "simple"
    )
    shuffles = [line for line in plan.splitlines() if " Exchange " in line]
    # One shuffle for the surveys and their cells, and one for the replicated taxon axis.
    assert sum("share" in line for line in shuffles) == 2
    assert not any("band" in line for line in shuffles)


def test_dense_cells_preserve_null_and_duplicate_surveys(spark):
    cells = make_df(
        spark,
        "survey string, stratum string, taxon string, value string",
        [
            ("twice", HERB, "Poa", "1"),
            ("blank", HERB, "Zea", None),
            ("blank", TREE, "Zea", "2"),
            ("unlisted", HERB, "Poa", "3"),
            (None, HERB, "Poa", "4"),
        ],
    )
    axis = [(HERB, "Poa", 1), (HERB, "Zea", 2)]
    taxa = make_df(spark, "stratum string, taxon string, taxon_pos bigint", axis)
    surveys = make_df(
        spark, "survey string", [("twice",), ("twice",), ("blank",), (None,)]
    )
    dense_df = densify_cells(cells, taxa, surveys, band_rows=1).drop("stratum")
    assert Counter(map(tuple, dense_df.collect())) == {
        ("twice", "Poa", True, "1"): 2,
        ("twice", "Zea", False, ""): 2,
        ("blank", "Poa", False, ""): 1,
        ("blank", "Zea", True, ""): 1,
        (None, "Poa", False, ""): 1,
        (None, "Zea", False, ""): 1,
    }
    assert densify_cells(cells, taxa.limit(0), surveys).isEmpty()
    assert densify_cells(cells, taxa, surveys.limit(0)).isEmpty()


def test_republishing_replaces_tables_and_report_round_trips(
    spark, tmp_path, awkward_dir
):
    publish_long_tables(load_observations(spark, awkward_dir), str(tmp_path))
    attributes = publish_long_tables(example(spark), str(tmp_path)).attributes
    grid = assemble_report(load_long_tables(spark, str(tmp_path), attributes))
    wide_df = (
        to_wide_format(grid, 5).orderBy("row_pos").drop("page", "row_pos", "n_surveys")
    )
    assert [list(row) for row in wide_df.collect()] == SHEET


def test_survey_cells_prunes_to_six_columns_and_preaggregates_before_single_shuffle(
    spark, awkward_dir
):
    plan = get_query_plan(survey_cells(load_observations(spark, awkward_dir)))
    (read_schema,) = (
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert read_schema.count(",") == 5
    assert plan.count(") Exchange") == 1
    assert "partial_min_by" in plan
