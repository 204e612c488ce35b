"""Tests for importing workbooks written by this library or saved by spreadsheet applications."""

from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from hypothesis import settings

from tests.support import HERB, get_published_path, to_sorted_rows, table
from tests.worked_example import SHEET
from vegloom.cli import main

RECORDS = sorted(
    (survey, stratum, taxon, value, protocol)
    for stratum, taxon, *values in SHEET[6:]
    for survey, protocol, value in zip(SHEET[0][2:], SHEET[4][2:], values)
    if value
)


def _pack(path, cells_xml: str, shared_strings_xml: str = "") -> None:
    """Write an XLSX file with a data sheet followed by a notes sheet.

    The data sheet is stored as ``sheet2.xml``, so sheet order differs from file order.
    """
    parts = {
        "xl/workbook.xml": '<workbook xmlns="main" xmlns:r="links"><sheets>'
        '<sheet name="Feuil1" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        '<Relationship Id="a" Type="/worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Type="/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        '<Relationship Id="c" Type="/sharedStrings" Target="strings.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": '<worksheet><row><c r="C7"><v>9</v></c></row></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet><cols><col min="1"/></cols>{cells_xml}</worksheet>',
        "xl/strings.xml": f"<sst>{shared_strings_xml}</sst>",
    }
    with ZipFile(path, "w") as package:
        for name, content in parts.items():
            package.writestr(name, content)


def _write_workbook(path, rows) -> None:
    """Write a workbook that stores every value, including the empty string, as a shared string."""
    shared_strings = sorted({text for row in rows for text in row})
    cells_xml = "".join(
        f'<c r="{column}{row_number}" s="1" t="s"><v>{shared_strings.index(text)}</v></c>'
        for row_number, row in enumerate(rows, start=1)
        for column, text in zip("ABCDEFGHIJ", row)
    )
    _pack(
        path,
        cells_xml,
        "".join(f"<si><t>{escape(text)}</t></si>" for text in shared_strings),
    )


def test_imports_workbooks_saved_by_other_applications(spark, tmp_path):
    (tmp_path / "2019").mkdir()
    _write_workbook(tmp_path / "2019/left.XLSX", [row[:3] for row in SHEET])
    reordered_rows = [*reversed(SHEET[:5]), *SHEET[5:8], [], *SHEET[8:]]
    _write_workbook(
        tmp_path / "relevés 100%.xlsx", [row[:2] + row[3:] for row in reordered_rows]
    )
    _write_workbook(tmp_path / "no plants.xlsx", SHEET[:6])
    (tmp_path / "~$left.xlsx").write_text("a made-up lock file")
    main(["reimport", str(tmp_path), "--workbooks", "--out", f"{tmp_path}/out"])
    assert (
        to_sorted_rows(pq.read_table(get_published_path(tmp_path / "out") / "records"))
        == RECORDS
    )


def test_collects_corrections_from_all_returned_workbooks(spark, tmp_path):
    def save_workbook(name, surveys, **values_by_taxon):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        matrix = [
            [HERB, taxon, *values.split("|")]
            for taxon, values in values_by_taxon.items()
        ]
        _write_workbook(
            tmp_path / f"{name}.xlsx", [["", "numero_releve", *surveys], [], *matrix]
        )

    save_workbook("sent/first", "ABC", Poa="1|2|3", Carex="|4|", Zea="5||5")
    save_workbook("sent/never returned", "D", Poa="1")
    for folder in ("sent", "back"):
        save_workbook(f"{folder}/without a number", [""], Poa="1")
    save_workbook("back/untouched", "ABC", Poa="1|2|3", Carex="|4|", Zea="5||5")
    save_workbook("back/reordered", "BA", Zea="|5", Poa="3|2", Carex="4|", Iris="|1")
    save_workbook("back/without a row", "AB", Poa="2|5", Carex="|4")
    save_workbook("back/cleared", "C", Poa="")

    main(
        ["corrections", f"{tmp_path}/sent", f"{tmp_path}/back", "--out", str(tmp_path)]
    )

    assert set(
        to_sorted_rows(pq.read_table(get_published_path(tmp_path) / "corrections"))
    ) == {
        ("A", HERB, "Poa", "1", "2", "changed", 2, False),
        ("A", HERB, "Iris", None, "1", "added", 1, False),
        ("A", HERB, "Zea", "5", None, "removed", 1, False),
        ("B", HERB, "Poa", "2", "3", "changed", 1, True),
        ("B", HERB, "Poa", "2", "5", "changed", 1, True),
        ("C", HERB, "Poa", "3", None, "removed", 1, False),
        ("C", HERB, "Zea", "5", None, "removed", 1, False),
    }
