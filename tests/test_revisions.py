"""Tests for revision change detection and the data loss threshold."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    ABUNDANCE_PROTOCOL,
    HERB,
    get_published_path,
    make_observation,
    to_sorted_rows,
    make_surveys_df,
    table,
)
from vegloom.plans.revisions import ExcessiveLossError, publish_revision


def test_diff_matches_fields_by_name_and_treats_blanks_as_missing(spark, tmp_path):
    def publish(*rows):
        return to_sorted_rows(
            publish_revision(table(spark, "observations", rows), str(tmp_path), 1)
        )

    moved_row = make_observation("B", "Zea", "5")
    old_rows = [
        make_observation("A", "Poa", "1", pente=2.0),
        make_observation("A", "Iris", "3"),
        make_observation("A", "Acer", ""),
    ]
    assert publish(*old_rows, moved_row) == []
    new_rows = [
        make_observation("A", "Poa", "2"),
        make_observation("A", "Iris", ""),
        make_observation("A", "pente", "4", ""),
    ]
    assert publish(moved_row, *new_rows, make_observation("", None)) == [
        ("header", "", "", "type_releve", "added", None, ABUNDANCE_PROTOCOL),
        ("header", "A", "", "pente", "removed", "2.0", None),
        ("matrix", "A", "", "pente", "added", None, "4"),
        ("matrix", "A", HERB, "Iris", "removed", "3", None),
        ("matrix", "A", HERB, "Poa", "changed", "1", "2"),
    ]
    published_tables = {path.name for path in get_published_path(tmp_path).iterdir()}
    assert published_tables == {"surveys", "header", "taxa", "cells", "changes"}


def test_revision_exceeding_max_loss_is_not_published(spark, tmp_path):
    def publish(taxa):
        return publish_revision(
            make_surveys_df(spark, {"A": taxa}), str(tmp_path), max_loss=0.25
        )

    publish("abcd")
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ExcessiveLossError, match="matrix would lose 2 of its 4"):
        publish("abxyz")
    assert set(tmp_path.rglob("*")) == paths_before

    publish("abc")
    assert pq.read_table(get_published_path(tmp_path) / "changes")[
        "label"
    ].to_pylist() == ["d"]


def test_max_loss_rejects_percentage_instead_of_fraction(spark, tmp_path):
    with pytest.raises(ValueError, match="share from 0 to 1"):
        publish_revision(make_surveys_df(spark, {}), str(tmp_path), max_loss=10)
