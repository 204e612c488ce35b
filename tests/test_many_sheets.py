"""Tests that many small sheets are written without per-sheet driver work or per-sheet tasks."""

from itertools import islice

import pytest
from pyspark import TaskContext

from tests.support import make_df
from vegloom.distributed.folders import Folder
from vegloom.session import session_settings
from vegloom.sources import sheets
from vegloom.sources.sheets import write_report

_ROW_SCHEMA = (
    "row_pos bigint, stratum string, label string, n_surveys bigint, "
    "entries array<struct<slot: int, value: string>>"
)
_TWO_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}


def _make_grid_df(spark, keys, key_type="bigint"):
    def generate_rows(key):
        yield key, 3, "herbacée", 'Poa "x",\r\ny', 2, [{"slot": 2, "value": "0.5"}]
        yield key, 1, "", "numero_releve", 2, [{"slot": 1, "value": f"R{key}"}]
        yield key, 2, "", "", 2, []

    return make_df(
        spark,
        f"report {key_type}, {_ROW_SCHEMA}",
        [row for key in keys for row in generate_rows(key)],
    )


def _build_expected_files(keys, dir_template="report={}"):
    csv_template = ',numero_releve,R{},\n,,,\nherbacée,"Poa ""x"",\r\ny",,0.5\n'
    return sorted(
        (dir_template.format(key), ".csv", csv_template.format(key).encode())
        for key in keys
    )


def _read_output_files(root):
    files = (
        path
        for path in root.rglob("*")
        if path.is_file() and "_SUCCESS" not in path.name
    )
    return sorted(
        (str(path.parent.relative_to(root)), path.suffix, path.read_bytes())
        for path in files
    )


@pytest.mark.parametrize("n_reports", [0, 50])
def test_numeric_report_keys_skip_driver_side_renames(
    spark, tmp_path, monkeypatch, n_reports
):
    monkeypatch.setattr(
        Folder, "rename_text_parts", lambda *_: pytest.fail("Renamed one by one")
    )
    root = tmp_path / "relevés 100%"
    with session_settings(spark, _TWO_ROW_BATCH_CONF):
        write_report(_make_grid_df(spark, range(n_reports)), f"file://{root}")
    assert _read_output_files(root) == _build_expected_files(range(n_reports))
    assert [path.name for path in root.glob("_*")] == ["_SUCCESS"]


def test_truncated_task_attempt_leaves_no_partial_sheet(spark, tmp_path, monkeypatch):
    original_store_sheets = sheets._store_sheets

    def truncate_first_attempt(root, staging_dir, batches):
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        return original_store_sheets(
            root, staging_dir, islice(batches, 2) if is_first_attempt else batches
        )

    monkeypatch.setattr(sheets, "_store_sheets", truncate_first_attempt)
    with session_settings(spark, _TWO_ROW_BATCH_CONF):
        write_report(_make_grid_df(spark, range(50)), str(tmp_path / "sheets"))
    assert _read_output_files(tmp_path / "sheets") == _build_expected_files(range(50))


def test_write_report_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(Exception, match="exists"):
        write_report(_make_grid_df(spark, [1]), str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("key", "kind", "folder"),
    [
        (None, "bigint", "report=__HIVE_DEFAULT_PARTITION__"),
        ("../a", "string", "report=..%2Fa"),
    ],
)
def test_null_and_string_keys_use_spark_partition_path_encoding(
    spark, tmp_path, key, kind, folder
):
    write_report(_make_grid_df(spark, [key], kind), str(tmp_path / "sheets"))
    assert _read_output_files(tmp_path / "sheets") == _build_expected_files(
        [key], folder
    )


def test_non_local_file_system_gets_identical_sheets(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.reports.link./out", tmp_path.as_uri())
    write_report(_make_grid_df(spark, range(3)), "viewfs://reports/out/sheets")
    assert [
        file for file in _read_output_files(tmp_path / "sheets") if file[1] != ".crc"
    ] == _build_expected_files("012")


def test_local_part_files_are_renamed_without_listing_job(spark, tmp_path):
    for page in range(50):
        (tmp_path / f"page={page}").mkdir()
        (tmp_path / f"page={page}" / "part-0.c000.txt").touch()
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    Folder(spark, str(tmp_path)).rename_text_parts(lambda name: f"{name}.csv")
    assert set(tracker.getJobIdsForGroup()) <= job_ids_before
    assert [path.name for path in tmp_path.glob("*/*")] == ["part-0.c000.csv"] * 50
