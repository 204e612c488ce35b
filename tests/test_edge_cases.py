"""Edge-case tests that run jobs on small synthetic inputs with hand-computed results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from tests.support import (
    ABUNDANCE_PROTOCOL,
    SPARSE_LABEL,
    HERB,
    UNSTRATIFIED,
    TREE,
    change,
    make_observation,
    to_sorted_rows,
    write_tables,
)
from vegloom.catalogue import discover_jobs

# Job name -> (input tables, expected rows in sorted order, filter applied to the result).
CASES: dict[str, tuple[dict, list[tuple], str]] = {}
_UUID = "abcdef01-0000-0000-0000-000000000000"


def register_case(
    job: str, observations: list, expected: list[tuple], where="true", **tables
) -> None:
    CASES[job] = {"observations": observations, **tables}, expected, where


def plants(**taxa_by_survey: str) -> list[dict]:
    return [
        make_observation(survey, taxon, "1")
        for survey, taxa in taxa_by_survey.items()
        for taxon in taxa
    ]


def make_locations(**coords_by_survey: tuple[int, int]) -> list[dict]:
    return [
        {"numero_releve": survey, "x_m": x, "y_m": y}
        for survey, (x, y) in coords_by_survey.items()
    ]


def habitats(**surveys_by_habitat: str) -> list[dict]:
    return [
        {"numero_releve": s, "habitat_code": h}
        for h, surveys in surveys_by_habitat.items()
        for s in surveys
    ]


def make_surveys_by_year(**year_by_survey: int) -> list[dict]:
    return [
        make_observation(survey, None, date_min=date(year, 6, 1))
        for survey, year in year_by_survey.items()
    ]


def june_date(day: int) -> date:
    return date(2020, 6, day)


register_case(
    "abundance_recode_audit",
    [
        make_observation("A", "a", "+"),
        make_observation(None, "a", "+"),
        make_observation("A", "a", SPARSE_LABEL),
        make_observation("A", None, "9"),
    ],
    [
        (1, ABUNDANCE_PROTOCOL, "+", "+", False, 2, 1),
        (3, ABUNDANCE_PROTOCOL, SPARSE_LABEL, "0.5", True, 1, 1),
    ],
)
register_case(
    "cell_conflicts",
    [make_observation("A", "a", label) for label in ("2a", "2b")]
    + [make_observation("A", "b", n) for n in "131"],
    [("A", HERB, "b", "1", "1", 2, 3)],
)
register_case(
    "report_row_accounting",
    [
        make_observation(None, None),
        make_observation(None, "a"),
        *(make_observation("A", "a", n) for n in ("2a", "2a", "2b")),
    ],
    [(1, "no_taxon", None), (2, "no_survey", None), (3, "used", 3), (4, "repeat", 3)]
    + [(5, "overridden", 3)],
)
register_case(
    "stratum_cover_check",
    [
        make_observation("A", None, strate_herbacee_recouvrement=150),
        make_observation("A", "a", "2"),
        make_observation("A", "b", "5"),
    ],
    [("A", HERB, 2, 100 * (1 - 0.85 * 0.125), 150)],
)
register_case(
    "header_conflicts",
    [
        make_observation("A", "a", exposition=aspect)
        for aspect in ("N", None, "", "S", "S", "")
    ],
    [("A", "exposition", 3, "N", "", 3)],
)
register_case(
    "attribute_completeness",
    [
        make_observation("A", None, exposition="  "),
        make_observation("B", None),
        make_observation("B", None, exposition="N"),
    ],
    [(0, "exposition", 2, 1, 0.5)],
    where="attribute = 'exposition'",
)
register_case(
    "record_id_audit",
    [
        make_observation("A", "a", unique_id_sinp=record_id)
        for record_id in (_UUID, _UUID.upper(), _UUID[1:], None)
    ],
    [(1, _UUID, "repeated", 2, 1), (2, _UUID, "repeated", 2, 1)]
    + [(3, _UUID[1:], "malformed", 1, 3), (4, None, "missing", None, None)],
)
register_case(
    "duplicate_surveys",
    plants(B="abcde", A="edcba", C="abcd", D="abcd"),
    [("A", "B", 2, 5), ("B", "B", 2, 5)],
)
register_case(
    "reused_number_visits",
    [
        make_observation(s, "a", date_min=june_date(day))
        for s, day in zip("AAABB", (1, 4, 8, 1, 4))
    ],
    [
        ("A", 1, None, june_date(1), june_date(4), 2, 1),
        ("A", 2, None, june_date(8), june_date(8), 1, 1),
    ],
)
register_case(
    "source_order_check",
    [
        make_observation(
            "A", taxon, label, unique_id_sinp=record_id, date_min=june_date(day)
        )
        for taxon, label, record_id, day in zip(
            "aabbb", "12123", [*"pqr", None, None], (1, 1, 2, 3, 3)
        )
    ],
    [("date_min", 4, 0, 1, False), ("date_min,unique_id_sinp", 2, 2, 0, False)]
    + [("src_seq", 0, 0, 0, True), ("unique_id_sinp", 2, 2, 0, False)],
)
register_case(
    "survey_diversity",
    [
        make_observation("A", "b", "2"),
        make_observation("A", "a", "2", TREE),
        *plants(A="a", B="a"),
    ],
    [("A", 2, math.log(2), 2, 1, "a"), ("B", 1, 0, 1, None, "a")],
)
register_case(
    "survey_indicator_values",
    [make_observation("A", "a", "3"), *plants(A="bc")],
    [("A", 3, 2, 3, 5, None)],
    taxon_reference=[
        {"taxon_name": "a", "light": 2},
        {"taxon_name": "b", "light": 6, "moisture": 5},
    ],
)
register_case(
    "synoptic_table",
    plants(A="abc", B="bc", C="bc", D="c", E="c"),
    [
        ("fen", "a", 1, 5, 0.2, "I", 3),
        ("fen", "b", 3, 5, 0.6, "III", 2),
        ("fen", "c", 5, 5, 1, "V", 1),
    ],
    habitat_labels=habitats(fen="ABCDE"),
)
register_case(
    "diagnostic_taxa",
    plants(A="abz", B="abz", C="az", D="z"),
    [("fen", "a", 3, 3, 1, 1)],
    habitat_labels=habitats(fen="ABC", bog="D"),
)
register_case(
    "doubtful_habitat_labels",
    plants(A="a", B="a", C="z", D="z"),
    [("C", "fen", 0, "bog", 1)],
    habitat_labels=habitats(fen="ABC", bog="D"),
)
register_case(
    "habitat_rarefaction",
    plants(A="ab", B="ac", C="a"),
    [
        ("fen", effort, 3, 3, taxa, 3 + 2 / 3)
        for effort, taxa in ((1, 5 / 3), (2, 7 / 3), (3, 3))
    ],
    habitat_labels=habitats(fen="ABC"),
)
register_case(
    "taxon_cooccurrence",
    plants(A="abc", B="abc", C="abc", D="abc", E="ab", F="a", G="z"),
    [("a", "b", 5, 6, 5, 5 / 6, 7 / 6)],
)
register_case(
    "frequent_taxon_sets",
    plants(A="abcd", B="abcd", C="abcd", D="abcd", E="abc", F="ab", G="d", H="d"),
    [
        ("a|b", 2, 6, 6 / 8),
        ("a|b|c", 3, 5, 5 / 8),
        ("a|c", 2, 5, 5 / 8),
        ("b|c", 2, 5, 5 / 8),
    ],
)
register_case(
    "survey_effort_totals",
    [
        make_observation("A", "a", None, HERB, None),
        make_observation("A", "b", None, None, ""),
    ],
    [
        (0, None, None, None, 2, 1, 2),
        (1, 0, None, None, 2, 1, 2),
        (2, 0, "", None, 2, 1, 2),
    ]
    + [(3, 0, "", UNSTRATIFIED, 1, 1, 1), (3, 0, "", HERB, 1, 1, 1)],
)
register_case(
    "observer_activity",
    [make_observation("A", "a", observateurs="ÉVA  B; Al,al,", date_min=june_date(1))]
    + [make_observation("B", "a", observateurs=" éva b")],
    [
        ("al", 1, 1, 1, june_date(1), june_date(1), 1),
        ("éva b", 2, 1, 1, june_date(1), june_date(1), 1),
    ],
)
register_case(
    "taxon_trends",
    plants(A="a", B="ab", C="a", D="z") + make_surveys_by_year(A=2010, B=2012, C=2012),
    [("a", 3, 2010, 2012, 1, 0), ("b", 1, 2012, 2012, 0.25, 0.25)],
)
register_case(
    "plot_turnover",
    plants(A="bcd", B="ab") + make_surveys_by_year(A=2011, B=2010),
    [("A", "P", "B", 365, 1, 2, 1, 0.75)],
    survey_locations=[{"numero_releve": survey, "plot_code": "P"} for survey in "AB"],
)
register_case(
    "site_attribute_effects",
    [make_observation("A", None, altitude_min=-999, pente=math.nan)]
    + [
        make_observation(
            survey,
            taxon,
            altitude_min=altitude,
            exposition=taxon,
            roche_mere=bedrock,
            type_humus="",
        )
        for survey, taxon, altitude, bedrock in zip(
            "ABCD", "aabb", (0, 100, 200, 300), "xyxy"
        )
    ],
    [
        ("altitude_min", 4, 4, 0.8, 0.7),
        ("exposition", 4, 2, 1, 1),
        ("pente", 0, 0, None, None),
    ]
    + [("roche_mere", 4, 2, 0, -0.5), ("topographie", 0, 0, None, None)]
    + [("type_humus", 4, 1, None, None)],
)
register_case(
    "taxon_grid_atlas",
    plants(A="a", B="b", C="a") + make_surveys_by_year(A=2010, B=2020),
    [("a", -1, 1, 1, 1, None, None), ("a", 0, 0, 1, 2, date(2010, 6, 1), 1)]
    + [("b", 0, 0, 1, 2, june_date(1), 0)],
    survey_locations=make_locations(A=(0, 9_999), B=(9_999, 0), C=(-1, 10_000)),
)
register_case(
    "nearby_survey_dissimilarity",
    [make_observation("A", "a", "3"), *plants(B="ab", C="a")],
    [("A", "B", 250, 1, 3 / 5)],
    survey_locations=make_locations(A=(0, 0), B=(-150, -200), C=(250, 1)),
)
register_case(
    "protected_populations",
    plants(A="ab", B="a", C="a", D="a"),
    [("a", "A", 3, 600, 800), ("a", "D", 1, -1000, -1)],
    taxon_reference=[{"taxon_name": "a", "watch_status": "protected"}],
    survey_locations=make_locations(
        A=(0, 0), B=(600, 800), C=(1200, 1600), D=(-1000, -1)
    ),
)
register_case(
    "taxon_range_sizes",
    plants(A="abc", B="a", C="ab", D="a", E="ab", F="a"),
    [("a", 5, 4, 16), ("b", 3, 0, 8), ("c", 1, 0, 4)],
    survey_locations=make_locations(A=(0, 0), B=(2000, 0), C=(2000, 2000), D=(0, 2000))
    + make_locations(E=(1999, 1999), F=(0, 0)),
)
register_case(
    "public_occurrence_release",
    plants(A="a", B="z", C="z"),
    [("A", HERB, "a", "1", None, None, True, None, None, None)]
    + [("B", HERB, "z", "1", None, None, True, -5_000, 15_000, 10_000)]
    + [("C", HERB, "z", "1", None, None, False, 7, 8, None)],
    taxon_reference=[
        {"taxon_name": "a", "synonym_of": 2},
        {"taxon_name": "b", "synonym_of": 1, "watch_status": "protected"},
    ],
    survey_locations=[{"numero_releve": survey, "plot_code": "P"} for survey in "AB"]
    + make_locations(B=(-1, 10_000), C=(7, 8)),
)
register_case(
    "accepted_name_lists",
    plants(A="acdf"),
    [
        (1, "A", "c", 3, 2, 2),
        (3, "A", "d", None, 1, None),
        (4, "A", "f", None, 1, None),
    ],
    taxon_reference=[
        {"taxon_name": name, "synonym_of": target_id}
        for name, target_id in zip("abcdef", (2, 3, None, 5, 4, 9))
    ],
)
register_case(
    "taxonomy_survey_counts",
    plants(A="ab", B="az"),
    [(1, "a", None, 1, 1, 2), (2, "b", None, 1, 1, 1), (3, "c", None, 0, 2, 2)],
    taxon_reference=[{"taxon_name": name, "parent_id": 3} for name in "abc"],
)
register_case(
    "stale_reports",
    plants(A="ab", B="a"),
    [(1, 0, 1, 1, True), (2, 0, 0, 0, False)],
    observation_changes=[
        change(1, "D", 0),
        change(2, "U", 0, make_observation("A", "b", "2")),
    ]
    + [change(3, "D", 0), change(3, "U", 1, make_observation("B", "a", "1"))],
    export_requests=[{"surveys": "A"}, {"surveys": "B"}, {"dates": "2021-02-30"}],
)
register_case(
    "request_survey_matches",
    [
        make_observation(survey, "a", observateurs=observer)
        for survey, observer in zip(["R_1", "R21", "R_1"], "xyy")
    ],
    [(1, "R21", 1, 1, 1), (1, "R_1", 2, 1, 2), (2, "R_1", 1, 2, 2)],
    export_requests=[{"surveys": "R_1", "observers": " y,"}, {"surveys": r"\_"}],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> dict[str, Future]:
    """Run the selected jobs concurrently, since each one leaves most cores idle."""

    def run_job(job: str, data_dir) -> list[tuple]:
        tables, _, where = CASES[job]
        return to_sorted_rows(
            discover_jobs()[job](spark, write_tables(data_dir, tables)).where(where)
        )

    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job)) for job in jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_result(results, job):
    assert results[job].result() == [
        pytest.approx(row, abs=1e-9) for row in CASES[job][1]
    ]
