"""Tests for the command-line interface."""

from pathlib import Path
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest

from tests.support import (
    HERB,
    make_arrow_table,
    change,
    get_published_path,
    read_sheets,
    make_observation,
    write_tables,
)
from tests.worked_example import SHEET, example
from vegloom.catalogue import discover_jobs
from vegloom.cli import STREAMS, main
from vegloom.sources.publishing import publishing


def test_export_and_reimport(spark, tmp_path):
    example(spark).write.parquet(f"{tmp_path}/source")
    main(["export", f"{tmp_path}/source", "--out", f"{tmp_path}/report"])
    assert read_sheets(get_published_path(tmp_path / "report") / "sheets") == [SHEET]
    main(["reimport", f"{tmp_path}/report", "--out", str(tmp_path)])
    assert pq.read_table(get_published_path(tmp_path) / "records").num_rows == 10


def test_previous_version_is_listed_and_can_be_restored(spark, tmp_path, capsys):
    def run_cli(*command):
        main([*command, "--out", str(tmp_path)])
        return capsys.readouterr().out.split()

    with pytest.raises(SystemExit, match="Nothing has been published"):
        run_cli("current")
    with publishing(spark, str(tmp_path)) as second, publishing(
        spark, str(tmp_path)
    ) as first:
        for version_dir in (first, second):
            Path(version_dir).mkdir()
    assert (run_cli("current"), run_cli("unused")) == ([second], [first])
    run_cli("restore", first)
    assert (run_cli("current"), run_cli("unused")) == ([first], [second])


def test_export_workbooks_with_custom_conventions(spark, awkward_dir, tmp_path):
    (tmp_path / "brief.json").write_text('{"attributes": ["numero_releve"]}')
    options = [
        "--workbooks",
        "--conventions",
        f"{tmp_path}/brief.json",
        "--surveys",
        "no taxa",
    ]
    main(
        [
            "export",
            f"{awkward_dir}/observations.parquet",
            "--out",
            str(tmp_path),
            *options,
        ]
    )
    with ZipFile(
        get_published_path(tmp_path) / "sheets" / "page=0" / "surveys.xlsx"
    ) as workbook:
        assert workbook.read("xl/worksheets/sheet1.xml").count(b"<row ") == 2


def test_invalid_date_exits_with_error_message(spark, awkward_dir, tmp_path):
    source = f"{awkward_dir}/observations.parquet"
    with pytest.raises(SystemExit, match="'tomorrow' is not a real date"):
        main(["export", source, "--out", str(tmp_path), "--dates", "tomorrow"])


def test_job_writes_side_outputs_alongside_result(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "observation_validation",
            "--tables",
            awkward_dir,
            "--out",
            str(tmp_path),
        ]
    )
    output_tables = {path.name for path in get_published_path(tmp_path).iterdir()}
    assert output_tables == {"clean", "quarantine", "observation_validation"}


def test_stream_processes_inbox_files(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    changes = make_arrow_table(
        "observation_changes", [change(1, "U", 0), change(2, "U", 5)]
    )
    pq.write_table(changes, tmp_path / "inbox" / "first.parquet")
    main(
        [
            "stream",
            "daily-edits",
            "--inbox",
            f"{tmp_path}/inbox",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert pq.read_table(get_published_path(tmp_path / "out") / "result")[
        "n_changes"
    ].to_pylist() == [2]


def test_revise_from_truncated_source_requires_max_loss_override(spark, tmp_path):
    def revise(source, *options):
        main(["revise", f"{tmp_path}/{source}", "--out", f"{tmp_path}/out", *options])

    example(spark).write.parquet(f"{tmp_path}/whole")
    example(spark).where("numero_releve = 'R10'").write.parquet(f"{tmp_path}/part")
    revise("whole")
    with pytest.raises(SystemExit, match="header would lose"):
        revise("part")
    revise("part", "--max-loss", "1")
    changes = pq.read_table(get_published_path(tmp_path / "out") / "changes")
    assert set(changes["kind"].to_pylist()) == {"removed"}


def test_streamed_report_can_be_exported_at_any_version(spark, tmp_path):
    def export_and_read_last_row(*options):
        main(["export-live", f"{tmp_path}/live", "--out", f"{tmp_path}/out", *options])
        return read_sheets(get_published_path(tmp_path / "out") / "sheets")[0][-1]

    tables_dir = write_tables(
        tmp_path, {"observations": [make_observation("A", "Poa", "1")]}
    )
    (tmp_path / "inbox").mkdir()
    changes = make_arrow_table(
        "observation_changes", [change(1, "U", 0, make_observation("A", "Zea", "2"))]
    )
    pq.write_table(changes, tmp_path / "inbox" / "first.parquet")
    path_args = [
        "--tables",
        tables_dir,
        "--inbox",
        f"{tmp_path}/inbox",
        "--out",
        f"{tmp_path}/live",
    ]
    main(["stream", "report", *path_args])
    assert export_and_read_last_row() == [HERB, "Zea", "2"]
    assert export_and_read_last_row("--version", "0") == [HERB, "Poa", "1"]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_mentions_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in [*discover_jobs(), *STREAMS] if f"`{name}`" not in readme
    ] == []
