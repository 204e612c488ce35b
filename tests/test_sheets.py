"""Tests for serializing, parsing and reimporting CSV sheets."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import make_df, to_sorted_rows
from tests.worked_example import SHEET
from vegloom.functions.csv_text import (
    is_well_formed,
    quote_field,
    split_fields,
    split_records,
)
from vegloom.operators.records import survey_cells
from vegloom.sources.sheets import InvalidSheetError, read_fields, reimport_sheets

_FIELDS = st.lists(st.text(',"\r\n |é🌿\\', max_size=5), min_size=2, max_size=5)


def _write_csv(path, lines, **dialect):
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, **dialect).writerows(lines)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(_FIELDS, min_size=20, max_size=40))
def test_quoting_and_splitting_round_trip(spark, lines):
    serialized = F.transform(
        "lines", lambda line: F.array_join(F.transform(line, quote_field), ",")
    )
    records = split_records(F.concat(F.array_join(serialized, "\n"), F.lit("\n")))
    parsed, well_formed = (
        make_df(spark, "lines array<array<string>>", [(lines,)])
        .select(F.transform(records, split_fields), F.forall(records, is_well_formed))
        .collect()[0]
    )
    assert parsed == lines
    assert well_formed


def test_reimport_reads_sheets_saved_by_other_tools(spark, tmp_path):
    _write_csv(
        tmp_path / "left.csv", [line[:3] for line in SHEET], quoting=csv.QUOTE_ALL
    )
    reordered = [*reversed(SHEET[:5]), *SHEET[5:]]
    _write_csv(tmp_path / "right.csv", [line[:2] + line[3:] for line in reordered])
    assert to_sorted_rows(reimport_sheets(spark, str(tmp_path))) == sorted(
        (survey, stratum, taxon, value, protocol)
        for stratum, taxon, *values in SHEET[6:]
        for survey, protocol, value in zip(SHEET[0][2:], SHEET[4][2:], values)
        if value
    )


@pytest.mark.parametrize(
    "lines",
    [SHEET[1:], SHEET[:5] + SHEET[6:], SHEET[1:] + SHEET[:1]],
    ids=["no survey numbers", "no blank line", "numbers below the blank line"],
)
def test_reimport_rejects_invalid_sheet(spark, tmp_path, lines):
    _write_csv(tmp_path / "good.csv", SHEET)
    _write_csv(tmp_path / "bad.csv", lines)
    with pytest.raises(InvalidSheetError, match="bad.csv"):
        reimport_sheets(spark, str(tmp_path))


def test_reimport_result_does_not_reread_source_files(spark, tmp_path):
    _write_csv(tmp_path / "sheet.csv", SHEET)
    reimported = reimport_sheets(spark, str(tmp_path))
    _write_csv(tmp_path / "sheet.csv", SHEET[:6])
    assert reimported.count() == sum(
        bool(value) for line in SHEET[6:] for value in line[2:]
    )


def test_reimport_handles_blank_duplicate_and_ragged_lines(spark, tmp_path):
    # Synthetic sheets with deliberately irregular lines.
    lines = [
        ",numero_releve,A,A,",
        "",
        "herbs,Zea,,,",
        "herbs",
        "herbs,Zea",
        '"a,b",Zea,"",,',
    ]
    lines += [
        ",,1",
        '"a,b","P\noa",,2',
        "herbs,Poa,,,3,4",
        "herbs,Poa, ",
        "herbs,Poa, ",
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    (tmp_path / "no-taxa.csv").write_text(",numero_releve,B\n,,\n")
    assert to_sorted_rows(reimport_sheets(spark, str(tmp_path))) == [
        ("", "herbs", "Poa", "3", ""),
        ("", "herbs", "Poa", "4", ""),
        ("A", "", "", "1", ""),
        ("A", "a,b", "P\noa", "2", ""),
        ("A", "herbs", "Poa", " ", ""),
        ("A", "herbs", "Poa", " ", ""),
    ]


def test_reimport_of_empty_directory_returns_no_records(spark, tmp_path):
    assert reimport_sheets(spark, str(tmp_path)).isEmpty()


def test_read_fields_parses_only_requested_lines(spark, tmp_path):
    for page in range(3):
        (tmp_path / f"page={page}").mkdir()
        csv_text = f',numero_releve,A,B\nherbs,Poa,,"{page},5"\nherbs,Zea,,\n'
        (tmp_path / f"page={page}" / "sheet.csv").write_text(csv_text)
    requested_lines = make_df(
        spark, "page bigint, row_pos bigint", [(1, 2), (1, 2), (2, 3), (5, 1)]
    )
    assert to_sorted_rows(read_fields(spark, str(tmp_path), requested_lines)) == [
        (1, 2, "herbs", "Poa", 2, "1,5"),
        (2, 3, "herbs", "Zea", None, None),
    ]
