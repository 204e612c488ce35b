"""Tests for nearest sites, priority squares and range sizes against brute-force results."""

import math
import random
from collections import Counter
from itertools import permutations

import pytest

from tests.support import make_df, to_sorted_rows, make_surveys_df, table
from vegloom.spatial.gaps import find_nearest_sites
from vegloom.spatial.priorities import select_priority_squares
from vegloom.spatial.ranges import get_hull_candidates, taxon_range_sizes


def _make_located_surveys(spark, occurrences):
    """Return observation and location DataFrames with one survey per ``(x, y, taxa)`` tuple."""
    location_rows = [
        {"numero_releve": str(n), "x_m": x, "y_m": y}
        for n, (x, y, _) in enumerate(occurrences)
    ]
    taxa_by_survey = {str(n): taxa for n, (*_, taxa) in enumerate(occurrences)}
    return make_surveys_df(spark, taxa_by_survey), table(
        spark, "survey_locations", location_rows
    )


def test_nearest_site_handles_dense_clusters_ties_and_extreme_coordinates(spark):
    rng, max_coord = random.Random(0), 2**31 - 1

    def sample_points(centre, max_offset, count):
        return {
            tuple(centre + rng.randint(-max_offset, max_offset) for _ in "xy")
            for _ in range(count)
        }

    points = (
        sample_points(0, 15, 150)
        | sample_points(-90_000, 40_000, 60)
        | {(-max_coord, -max_coord)}
    )
    sites = [(x, y, f"site {rng.random()}") for x, y in points]
    targets = (
        sample_points(0, 25, 300)
        | sample_points(0, 200_000, 200)
        | {(max_coord, max_coord), (max_coord, -max_coord)}
    )
    expected = {}
    for x, y in targets:
        squared_distance, name = min(
            ((a - x) ** 2 + (b - y) ** 2, name) for a, b, name in sites
        )
        expected[x, y, name] = math.sqrt(squared_distance)
    nearest_df = find_nearest_sites(
        make_df(spark, "x long, y long", targets),
        make_df(spark, "x long, y long, name string", sites),
    )
    assert {row[:3]: row.distance_m for row in nearest_df.collect()} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("shortlist", [4, 1000])
def test_priority_squares_match_full_greedy_search_for_any_shortlist_size(
    spark, shortlist
):
    rng = random.Random(0)
    all_taxa = [f"plant {n}" for n in range(12)]
    taxa_by_square = {
        (x, y): set(
            rng.choices(all_taxa, [0.6**n for n in range(12)], k=rng.randint(1, 6))
        )
        for x in range(-6, 6)
        for y in range(-6, 6)
    }
    occurrences = [
        (1000 * x + 999, 1000 * y, [name])
        for (x, y), taxa in taxa_by_square.items()
        for name in taxa
    ]
    checklist = [{"taxon_name": name, "watch_status": "protected"} for name in all_taxa]

    coverage, expected = Counter(), []
    while gains := {
        square: sum(coverage[taxon] < 3 for taxon in taxa)
        for square, taxa in taxa_by_square.items()
    }:
        best = min(gains, key=lambda square: (-gains[square], square))
        if not gains[best]:
            break
        coverage.update(taxa_by_square[best])
        n_secured = sum(count >= 3 for count in coverage.values())
        expected.append(
            (
                len(expected) + 1,
                *best,
                len(taxa_by_square.pop(best)),
                gains[best],
                n_secured,
            )
        )
    observations, locations = _make_located_surveys(spark, occurrences)
    checklist_df = table(spark, "taxon_reference", checklist)
    selected_df = select_priority_squares(
        observations, checklist_df, locations, shortlist=shortlist
    )
    assert to_sorted_rows(selected_df) == expected


def test_range_sizes_match_brute_force_convex_hull(spark, as_if_large):
    def compute_hull_area(points):
        def is_hull_edge(a, b):
            def is_left_or_on_segment(c):
                cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (
                    c[0] - a[0]
                )
                return cross_product > 0 or (
                    cross_product == 0 and min(a, b) <= c <= max(a, b)
                )

            return all(map(is_left_or_on_segment, points))

        edges = (pair for pair in permutations(points, 2) if is_hull_edge(*pair))
        return sum(a[0] * b[1] - a[1] * b[0] for a, b in edges) / 2

    rng = random.Random(0)
    points_by_taxon = {
        f"plant {n}": {
            tuple(step * rng.randint(-5, 5) for _ in "xy") for _ in range(n + 1)
        }
        for n, step in enumerate([300, 1000, 4500] * 20)
    }
    points_by_taxon |= {
        "flat": {(x * 900, 7) for x in range(9)},
        "tall": {(7, y * 900) for y in range(9)},
    }
    occurrences = [
        (x, y, [taxon]) for taxon, points in points_by_taxon.items() for x, y in points
    ] * 2
    assert to_sorted_rows(
        taxon_range_sizes(*_make_located_surveys(spark, occurrences))
    ) == sorted(
        (
            taxon,
            len(points),
            compute_hull_area(points) / 10**6,
            4 * len({(x // 2000, y // 2000) for x, y in points}),
        )
        for taxon, points in points_by_taxon.items()
    )


def test_hull_candidates_prune_most_points_of_common_taxon(spark):
    coord_exprs = ("pmod(hash(id), 100000) x", "pmod(hash(id, 1), 100000) y")
    points = spark.range(200_000).selectExpr(
        "'Poa' taxon", *coord_exprs, "x div 2000 square_x"
    )
    assert get_hull_candidates(points).selectExpr("sum(size(points))").first()[0] < 200
