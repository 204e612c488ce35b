"""Tests that overlapping export requests share the computation of cell values."""

import pytest

from tests.support import (
    HERB,
    get_query_plan,
    get_published_path,
    read_sheets,
    make_observation,
    to_sorted_rows,
    table,
)
from vegloom.operators.records import first_observation
from vegloom.plans import batch


def test_only_surveys_split_by_filter_are_deduplicated_per_request(
    spark, tmp_path, monkeypatch
):
    def spy_first_observation(records, *keys):
        processed_surveys.extend(row.survey for row in records.collect())
        return first_observation(records, *keys)

    processed_surveys = []
    monkeypatch.setattr(batch, "first_observation", spy_first_observation)
    input_data = [
        ("A", "1", "x y"),
        ("A", "2", "x y"),
        ("B", "3", "x"),
        ("B", "4", "y"),
    ]
    rows = [
        make_observation(survey, "Poa", label, observateurs=observers)
        for survey, label, observers in input_data
    ]
    requests = table(
        spark, "export_requests", [{}, {"observers": "x"}, {"observers": "y"}]
    )
    batch.export_requested_reports(
        table(spark, "observations", rows), requests, str(tmp_path)
    )

    assert processed_surveys.count("A") == 2
    sheets = (
        read_sheets(get_published_path(tmp_path) / "sheets" / f"request_id={n}")
        for n in (1, 2, 3)
    )
    assert [sheet[-1][2:] for (sheet,) in sheets] == [
        ["1", "3"],
        ["1", "3"],
        ["1", "4"],
    ]


def test_pagination_does_not_rejoin_cells_to_surveys(
    spark, tmp_path, monkeypatch, as_if_large
):
    plans = []
    monkeypatch.setattr(
        batch, "write_report", lambda grid, path: plans.append(get_query_plan(grid))
    )
    observations = table(spark, "observations", [make_observation("A", "Poa", "1")])
    batch.export_requested_reports(
        observations, table(spark, "export_requests", [{}]), str(tmp_path)
    )

    scans = [line for line in plans[0].splitlines() if line.startswith("ReadSchema")]
    cell_scans = [line for line in scans if "taxon:string,value:string" in line]
    assert cell_scans and all(
        "survey_pos:" in line and "survey:" not in line for line in cell_scans
    )


@pytest.mark.parametrize("crowded", [1000, 1], ids=["ordinary", "crowded"])
def test_null_and_duplicate_rows_map_to_correct_column_in_each_report(
    spark, tmp_path, monkeypatch, crowded
):
    monkeypatch.setattr(batch, "CROWDED_RECORDS", crowded)
    input_data = [
        (None, "Ulex", "1", "x y"),
        ("A", "Poa", None, "x"),
        ("A", "Poa", "2", "x"),
        ("B", "Zea", "3", "x y"),
        ("B", "Zea", "3", "x y"),
        ("A", None, None, "y"),
    ]
    rows = [
        make_observation(*fields, protocol=None, observateurs=observers)
        for *fields, observers in input_data
    ]
    rows.append(make_observation("A", "Zea", "4", observateurs="x"))
    requests = table(spark, "export_requests", [{"observers": "x"}, {"observers": "y"}])
    observations = table(spark, "observations", rows)
    manifest = batch.export_requested_reports(observations, requests, str(tmp_path))

    assert to_sorted_rows(manifest) == [
        (1, "written", 6, 2, 3, 3),
        (2, "written", 4, 2, 2, 1),
    ]
    sheets = (
        read_sheets(get_published_path(tmp_path) / "sheets" / f"request_id={n}")
        for n in (1, 2)
    )
    (first_sheet,), (second_sheet,) = sheets
    assert [line[2:] for line in first_sheet[:2]] == [["A", "B"], ["x", "x y"]]
    assert first_sheet[24:] == [
        [HERB, "Poa", "", ""],
        [HERB, "Ulex", "", ""],
        [HERB, "Zea", "4", "3"],
    ]
    assert [line[2:] for line in second_sheet[:2]] == [["B", "A"], ["x y", "y"]]
    assert second_sheet[24:] == [[HERB, "Ulex", "", ""], [HERB, "Zea", "3", ""]]


def test_duplicate_request_id_counts_rows_and_cells_per_occurrence(spark, tmp_path):
    observations = table(spark, "observations", [make_observation("A", "Poa", "1")])
    requests = table(spark, "export_requests", [{"request_id": 7}] * 2)
    manifest = batch.export_requested_reports(observations, requests, str(tmp_path))
    assert to_sorted_rows(manifest) == [(7, "written", 2, 1, 1, 2)]
