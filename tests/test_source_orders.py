"""Tests for checking multiple candidate sort keys of a source in one call."""

from tests.support import get_query_plan, make_observation, to_sorted_rows, write_tables
from vegloom.quality.ordering import check_sort_keys
from vegloom.sources.tables import load_observations


def test_taxon_records_are_not_rescanned_per_sort_key(spark, tmp_path):
    rows = [
        make_observation("A", "Poa", "1", altitude_min=5),
        make_observation("A", "Poa", "2", altitude_min=5),
        make_observation("A", "Zea", "1", altitude_min=7),
        make_observation("A", "Zea", None, protocol=None),
        make_observation("B", "Poa", "3"),
        make_observation("B", "Poa", "3"),
    ]
    observations = load_observations(
        spark, write_tables(tmp_path, {"observations": rows})
    )
    checks = check_sort_keys(
        observations, [["src_seq"], ["altitude_min"], ["numero_releve"]]
    )
    assert "lb_nom" not in get_query_plan(checks)
    assert to_sorted_rows(checks) == [
        ("altitude_min", 5, 3, 1, False),
        ("numero_releve", 6, 0, 2, False),
        ("src_seq", 0, 0, 0, True),
    ]
