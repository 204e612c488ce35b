"""Tests for the output files and idempotency of the export jobs."""

import pyarrow.parquet as pq

from tests.support import (
    ABUNDANCE_PROTOCOL,
    UNSTRATIFIED,
    get_published_path,
    read_sheet,
    make_observation,
    to_sorted_rows,
    table,
)
from tests.worked_example import example
from vegloom.operators.grid import to_wide_format
from vegloom.plans.batch import export_requested_reports
from vegloom.plans.extracts import export_extract_reports, ingest_extracts
from vegloom.plans.numeric_matrix import export_numeric_matrix
from vegloom.plans.resumable import export_pages
from vegloom.quality.validation import validate_observations
from vegloom.schema import REQUIRED_COLUMNS

# Synthetic extracts with deliberately malformed content.
_HEADER = ",".join([*REQUIRED_COLUMNS, "pente"])
_LINES = [
    f'u,"A, 1",{ABUNDANCE_PROTOCOL},Poa,2a,,4',
    "",
    'u,B,,"Poa,1,,4',
    "u,C,,Poa,1,,steep",
]
_FILES = [
    {"content": text}
    for text in ("\r\n".join([_HEADER, *_LINES]), "lb_nom\nPoa", _HEADER)
]


def _read_parquet_rows(path, *columns):
    return to_sorted_rows(pq.read_table(path, columns=list(columns)))


def _get_part_file_mtimes(output_dir):
    return {path: path.stat().st_mtime_ns for path in output_dir.rglob("part-*")}


def test_completed_export_is_not_rewritten(spark, tmp_path):
    export_pages(example(spark), str(tmp_path))
    original_mtimes = _get_part_file_mtimes(tmp_path)
    export_pages(example(spark), str(tmp_path))
    assert _get_part_file_mtimes(tmp_path) == original_mtimes


def test_ingest_quarantines_raw_lines_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        ingest_extracts(table(spark, "extract_files", _FILES), str(tmp_path))
    version_dir = get_published_path(tmp_path)
    assert _read_parquet_rows(
        version_dir / "observations", "numero_releve", "pente"
    ) == [("A, 1", 4.0)]
    assert _read_parquet_rows(
        version_dir / "quarantine", "file_id", "line_no", "line", "status"
    ) == [
        (1, 4, _LINES[2], "malformed"),
        (1, 5, _LINES[3], "bad_value"),
        (2, 2, "Poa", "missing_columns"),
    ]


def test_writes_sheet_per_accepted_extract_and_records_rejected_files(spark, tmp_path):
    export_extract_reports(table(spark, "extract_files", _FILES), str(tmp_path))
    expected_sheet = [
        ["", "numero_releve", "A, 1"],
        ["", "pente", "4.0"],
        ["", "type_releve", ABUNDANCE_PROTOCOL],
        ["", "", ""],
        [UNSTRATIFIED, "Poa", "2"],
    ]
    version_dir = get_published_path(tmp_path)
    assert {
        path.name: read_sheet(path)
        for path in (version_dir / "sheets").glob("file_id=*")
    } == {
        "file_id=1": expected_sheet,
        "file_id=3": [line[:2] for line in expected_sheet[:4]],
    }
    missing_columns = [name for name in REQUIRED_COLUMNS if name != "lb_nom"]
    assert _read_parquet_rows(
        version_dir / "refused", "file_id", "missing_required"
    ) == [(2, missing_columns)]


def test_numeric_matrix_includes_row_and_column_indexes(spark, tmp_path):
    export_numeric_matrix(example(spark), str(tmp_path))
    version_dir = get_published_path(tmp_path)
    assert _read_parquet_rows(version_dir / "rows", "row_index", "survey") == [
        (0, "R1"),
        (1, "R10"),
        (2, "R2"),
    ]
    assert _read_parquet_rows(version_dir / "columns", "col_index", "taxon")[2] == (
        2,
        "Quercus robur",
    )
    assert (2, 2, 4.0) in _read_parquet_rows(
        version_dir / "entries", "row_index", "col_index", "weight"
    )


def test_validation_routes_each_row_to_exactly_one_table(spark, tmp_path):
    rows = [
        make_observation(
            "R", "Poa", pente=float("nan"), altitude_min=0, altitude_max=5000
        ),
        make_observation(" ", None, pente=90.5),
        make_observation("R", "Poa", pente=90.0),
    ]
    for _ in range(2):
        validate_observations(table(spark, "observations", rows), str(tmp_path))
    assert _read_parquet_rows(get_published_path(tmp_path) / "clean", "src_seq") == [
        (1,),
        (3,),
    ]
    assert _read_parquet_rows(
        get_published_path(tmp_path) / "quarantine", "src_seq", "rules"
    ) == [(2, ["no_survey", "no_taxon", "slope_range"])]


def test_validation_skips_missing_columns(spark, tmp_path):
    violations_df = validate_observations(
        example(spark).drop("date_min"), str(tmp_path)
    )
    assert to_sorted_rows(violations_df) == [
        (15, "no_taxon", "R4"),
        (16, "no_survey", None),
    ]
