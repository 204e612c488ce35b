"""Tests for report delivery: table of contents, manifest and integrity checks."""

import hashlib
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_published_path, read_sheets, to_sorted_rows
from tests.worked_example import SHEET, example
from vegloom.cli import main
from vegloom.plans.delivery import find_integrity_errors
from vegloom.sources.publishing import publishing


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Path:
    base_dir = tmp_path_factory.mktemp("delivery")
    example(spark).write.parquet(f"{base_dir}/source")
    main(
        [
            "deliver",
            f"{base_dir}/source",
            "--out",
            f"{base_dir}/out",
            "--page-width",
            "2",
        ]
    )
    return base_dir / "out"


@pytest.fixture
def copy(original, tmp_path) -> Path:
    return shutil.copytree(original, tmp_path / "relevés 100%")


def test_table_of_contents_locates_every_survey(original):
    sheets = read_sheets(get_published_path(original) / "sheets")
    contents = (
        pq.read_table(get_published_path(original) / "contents")
        .sort_by("survey_pos")
        .to_pylist()
    )
    assert [entry["survey"] for entry in contents] == SHEET[0][2:]
    for entry in contents:
        assert (
            sheets[entry["page"]][0]["ABCD".index(entry["column"])] == entry["survey"]
        )
        assert entry["file"].startswith(f"page={entry['page']}/")


def test_manifest_has_checksum_for_every_file(original):
    sheets_dir = get_published_path(original) / "sheets"
    files = {
        str(path.relative_to(sheets_dir)): path.read_bytes()
        for path in sheets_dir.rglob("*.csv")
    }
    manifest = pq.read_table(get_published_path(original) / "manifest")
    assert to_sorted_rows(manifest.select(["file", "n_bytes", "sha256"])) == sorted(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    )


def test_copy_passes_verification_until_files_are_modified(spark, copy):
    version_dir = get_published_path(copy)
    for path in (copy, version_dir):
        main(["verify", "--out", f"{path}/"])
    first, second, *_ = sorted((version_dir / "sheets").rglob("*.csv"))
    first.write_bytes(first.read_bytes().replace(b"Carex nigra", b"Carex flava"))
    second.rename(second.with_name("other.csv"))

    assert to_sorted_rows(find_integrity_errors(spark, str(version_dir))) == [
        (f"page=0/{first.name}", "altered"),
        ("page=1/other.csv", "unexpected"),
        (f"page=1/{second.name}", "missing"),
    ]
    with pytest.raises(SystemExit, match="is altered"):
        main(["verify", "--out", str(copy)])


def test_restore_rejects_corrupted_version(spark, copy):
    corrupted_dir = get_published_path(copy)
    with publishing(spark, str(copy)) as latest_dir:
        Path(latest_dir).mkdir()
    (corrupted_dir / "sheets").rename(corrupted_dir / "mislaid")
    with pytest.raises(SystemExit, match="is missing"):
        main(["restore", corrupted_dir.name, "--out", str(copy)])
    assert get_published_path(copy) == Path(latest_dir)
    with pytest.raises(SystemExit, match="has no manifest"):
        main(["verify", "--out", str(copy)])
