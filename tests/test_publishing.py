"""Tests that outputs are replaced atomically and failed runs leave the previous version intact."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    get_published_path,
    make_observation,
    to_sorted_rows,
    table,
)
from vegloom.catalogue import discover_jobs
from vegloom.plans import release
from vegloom.sources.publishing import (
    NotPublishedError,
    VersionedOutput,
    publish_table,
    publishing_together,
)
from vegloom.sources.tables import write_table


def _read_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def _simulate_crash(*_):
    raise OSError("power cut")


def test_version_is_hidden_until_commit_and_last_commit_wins(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with output.new_edition() as outer_path:
        with pytest.raises(NotPublishedError):
            output.current()
        with output.new_edition() as inner_path:
            Path(inner_path).mkdir()
        assert output.current() == inner_path
    assert (output.current(), output.unused_paths()) == (outer_path, [inner_path])


def test_uncommitted_version_is_listed_as_unused_and_cannot_be_restored(
    spark, tmp_path
):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(SystemExit), output.new_edition() as uncommitted_path:
        Path(uncommitted_path).mkdir()
        raise SystemExit
    assert (output.history(), output.unused_paths()) == ([], [uncommitted_path])
    with pytest.raises(NotPublishedError):
        output.restore(Path(uncommitted_path).name)


def test_write_table_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "clean").mkdir()
    (tmp_path / "clean" / "notes.txt").write_text("somebody else's")
    files_before = _read_files(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path), "clean")
    assert _read_files(tmp_path) == files_before


def test_shared_version_only_includes_tables_in_same_directory(spark, tmp_path):
    shared_dir = tmp_path / "own"
    other_dir = tmp_path / "other"
    with publishing_together(spark, str(shared_dir)):
        for output_dir, name in (
            (shared_dir, "first"),
            (other_dir, "apart"),
            (shared_dir, "second"),
        ):
            publish_table(spark.range(1), str(output_dir), name)
        assert VersionedOutput(spark, str(shared_dir)).history() == []
        assert (get_published_path(other_dir) / "apart").exists()
    assert {path.name for path in get_published_path(shared_dir).iterdir()} == {
        "first",
        "second",
    }
    publish_table(spark.range(1), str(shared_dir), "later")
    assert {path.name for path in get_published_path(shared_dir).iterdir()} == {"later"}


@pytest.mark.parametrize(
    ("job", "module", "last_table"),
    [
        ("observation_validation", "quality.validation", "quarantine"),
        ("habitat_classifier", "models.habitat_classifier", "accuracy"),
        ("altitude_imputation", "models.altitude_imputation", "error"),
    ],
)
def test_failure_on_last_table_leaves_previous_output_unchanged(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch, job, module, last_table
):
    def fail_on_last_table(df, output_dir, name):
        return (
            _simulate_crash()
            if name == last_table
            else write_table(df, output_dir, name)
        )

    run_job = discover_jobs()[job]
    run_job(spark, awkward_dir, str(tmp_path))
    files_before = _read_files(tmp_path)
    monkeypatch.setattr(f"vegloom.{module}.write_table", fail_on_last_table)
    with pytest.raises(OSError, match="power cut"):
        run_job(spark, empty_dir, str(tmp_path))
    assert _read_files(tmp_path) == files_before


def test_release_publishes_locations_and_records_atomically(
    spark, tmp_path, monkeypatch
):
    protected_taxon = {"taxon_name": "Iris", "watch_status": "protected"}
    checklist = table(spark, "taxon_reference", [protected_taxon])
    locations = table(
        spark, "survey_locations", [{"numero_releve": "A", "x_m": 1, "y_m": 2}]
    )

    def publish(taxon):
        observations = table(spark, "observations", [make_observation("A", taxon)])
        return release.release_occurrences(
            observations, checklist, locations, str(tmp_path)
        )

    def write_surveys_only(df, output_dir, name, original_write=release.write_table):
        return (
            original_write(df, output_dir, name)
            if name == "surveys"
            else _simulate_crash()
        )

    previous_release = publish("Iris")
    files_before = _read_files(tmp_path)
    monkeypatch.setattr(release, "write_table", write_surveys_only)
    with pytest.raises(OSError, match="power cut"):
        publish("Poa")
    assert _read_files(tmp_path) == files_before
    assert to_sorted_rows(previous_release.select("taxon", "x_m")) == [("Iris", 5000)]
