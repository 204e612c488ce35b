"""Small test tables that cover edge cases. All names and data quality issues are synthetic.

The data is deliberately skewed: one survey number, record id, editor, edited row, plot and location
each account for about a third of their table, and one species list is duplicated many times.
"""

import csv
import datetime
import io
import random
import uuid
from decimal import Decimal

from tests.support import (
    ABUNDANCE_PROTOCOL,
    SPARSE_LABEL,
    HERB,
    UNSTRATIFIED,
    PRESENCE_PROTOCOL,
    RARE_LABEL,
    SHRUB,
    SINGLE_INDIVIDUAL_LABEL,
    TREE,
    moment,
    make_observation,
)
from vegloom.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS

EDGE_CASE_TEXTS = [
    "",
    " ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf",
    "a|b;c",
    "back\\slash",
    "ｚ",
    "🌿 x",
]
TAXA = [f"Planta {first}{second}ensis" for first in "abcdef" for second in "uvwxyz"]
EDGE_CASE_TAXA = [
    *EDGE_CASE_TEXTS,
    "Zea",
    "abies",
    "Érica",
    "PLANTA\xa0 auensis ",
    "Plnta auenses",
    "x" * 400,
]
LABELS = [
    SPARSE_LABEL,
    SINGLE_INDIVIDUAL_LABEL,
    RARE_LABEL,
    "1 : a",
    "2 : b",
    "3",
    "4",
    "5",
    None,
    "",
    "+",
    "10",
    "≥ 75%",
    "🌿1",
]
STRATA = [HERB] * 8 + [
    TREE,
    SHRUB,
    UNSTRATIFIED,
    None,
    "",
    "Strate muscinale",
    'odd, "layer"',
]
PROTOCOLS = [ABUNDANCE_PROTOCOL] * 6 + [
    PRESENCE_PROTOCOL,
    PRESENCE_PROTOCOL,
    None,
    "Transect",
    ABUNDANCE_PROTOCOL + " ",
]
OBSERVERS = [
    None,
    "",
    " ; ,",
    "Quervalin",
    "QUERVALIN ;  Drozemard",
    "d'Ambrulec, Éline  Rivière,éline rivière",
    ",".join(f"Helper {number}" for number in range(150)) + ";Quervalin",
]
DATES = [
    None,
    "2019-06-15",
    "2019-06-18",
    "2019-06-22",
    "2022-05-21",
    "2024-06-08",
    "1500-03-01",
]
SURVEYS = [
    *(
        f"{series}{number}"
        for series in ("VOR-", "VOR_20", "KEL-202")
        for number in range(16)
    ),
    *EDGE_CASE_TEXTS,
    "r1",
    "R1 ",
    "VOR%",
]
DUPLICATE_SURVEYS = [f"copy {number}" for number in range(20)]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    observations = _generate_observations(rng)
    return {
        "observations": observations,
        "observation_changes": _generate_changes(rng, observations),
        "extract_files": _generate_extracts(rng, observations),
        "export_requests": _generate_requests(),
        "taxon_reference": _generate_checklist(rng),
        "survey_locations": _generate_locations(rng),
        "habitat_labels": _generate_habitat_labels(rng),
    }


def _generate_site(rng: random.Random) -> dict:
    date_min, date_max = (
        day and datetime.date.fromisoformat(day) for day in rng.choices(DATES, k=2)
    )
    return {
        "observateurs": rng.choice(OBSERVERS),
        "date_min": date_min,
        "date_max": date_max,
        "altitude_min": rng.choice([None, -999, 0, 5000, 5001, *range(200, 2000, 150)]),
        "altitude_max": rng.choice([None, 900, 6000]),
        "pente": rng.choice([None, float("nan"), 0.0, 0.35, 90.0, 90.5]),
        "exposition": rng.choice([None, "N", *EDGE_CASE_TEXTS]),
        "surface": rng.choice([None, Decimal("0.00"), Decimal("25.50")]),
        "strate_arboree_recouvrement": rng.choice([None, -1, 100]),
        "strate_herbacee_recouvrement": rng.choice([None, 40, 101]),
        "type_releve": rng.choice(PROTOCOLS),
    }


def _generate_survey_rows(
    rng: random.Random, survey: str | None, taxa: list
) -> list[dict]:
    site = _generate_site(rng)
    rows = [
        make_observation(survey, taxon, rng.choice(LABELS), rng.choice(STRATA))
        for taxon in taxa
    ]
    return [row | (site if rng.random() < 0.9 else _generate_site(rng)) for row in rows]


def _generate_observations(rng: random.Random) -> list[dict]:
    rows = _generate_survey_rows(rng, "no taxa", [None]) + _generate_survey_rows(
        rng, None, ["Orphana sola", TAXA[0], None]
    )
    for position, survey in enumerate(SURVEYS):
        start = position % 24
        taxa = TAXA[start : start + rng.choice([1, 4, 10, 11, 12, 13])]
        rows += _generate_survey_rows(
            rng, survey, taxa + rng.choices([*taxa, *EDGE_CASE_TAXA, None], k=2)
        )
    template_rows = _generate_survey_rows(rng, None, TAXA[3:15])
    rows += [
        row | {"numero_releve": survey}
        for survey in DUPLICATE_SURVEYS
        for row in template_rows
    ]
    for _ in range(len(rows) // 16):
        rows += _generate_survey_rows(
            rng, "R1", [TAXA[0]] * 4 + rng.sample(TAXA + EDGE_CASE_TAXA, 4)
        )
    duplicate_id = str(uuid.UUID(int=rng.getrandbits(128)))
    for row in rows:
        unique_id = str(uuid.UUID(int=rng.getrandbits(128)))
        bad_ids = [duplicate_id, duplicate_id, duplicate_id.upper(), None, "É\n"]
        row["unique_id_sinp"] = rng.choice([unique_id] * 4 + bad_ids)
    rows += rng.sample(rows, 60)
    sequence_numbers = rng.sample(range(-500, 5000), len(rows) - 1) + [2**62]
    return [row | {"src_seq": seq} for row, seq in zip(rows, sequence_numbers)]


def _generate_changes(rng: random.Random, observations: list[dict]) -> list[dict]:
    target_seqs = [row["src_seq"] for row in rng.sample(observations, 80)] + list(
        range(9000, 9020)
    )
    changes = []
    for change_id in rng.sample(range(1000), 300):
        op = rng.choice("IUUD")
        change_time = rng.randrange(400) * rng.choice([15, 30, 31])
        changes.append(
            ({} if op == "D" else rng.choice(observations))
            | {
                "change_id": change_id,
                "op": op,
                "changed_at": moment(change_time),
                "received_at": moment(
                    change_time + rng.choice([-0.01, 0, 5, 10080, 10080.001, 30000])
                ),
                "editor_id": rng.choice([1, 1, 2, 3, 4, None]),
                "src_seq": rng.choice([target_seqs[0], *rng.sample(target_seqs, 2)]),
            }
        )
    noop_update = {"op": "U", "changed_at": moment(1), "received_at": moment(2)}
    changes += [
        row | noop_update | {"change_id": n}
        for n, row in enumerate(observations[:20], 2000)
    ]
    return changes + rng.sample(changes, 30)


def _to_csv(columns: list[str], rows: list[dict], line_ending: str) -> str:
    buffer = io.StringIO()
    values = ([row.get(column) for column in columns] for row in rows)
    csv.writer(buffer, lineterminator=line_ending).writerows([columns, *values])
    return buffer.getvalue()


def _generate_extracts(rng: random.Random, observations: list[dict]) -> list[dict]:
    header = ",".join(
        [*REQUIRED_COLUMNS, "date_min", "altitude_min", "pente", "surface"]
    )
    days = ("2020-02-29", "2021-02-30", "31/05/2019", "2020-1-1", "0000-01-01")
    suffixes = [
        *(f"{day},,," for day in days),
        *(
            f",{altitude},,"
            for altitude in ("-007", "2147483648", "1.0", "+1", " 1", "٣", '""', '"12"')
        ),
        *(
            f",,{slope},"
            for slope in ("-1.50", "1e3", ".5", "5.", "NaN", '"12,5"', "9" * 400)
        ),
        *(f",,,{area}" for area in ("1.005", "-1.005", "99999999.994", "99999999.995")),
        *(",,", ",,,,", ',,,"1', ',,,1"', ',,,"1"2', ',,, "1"'),
    ]
    lines = [
        f"u,S{n % 3},{ABUNDANCE_PROTOCOL},Poa,{n},,{suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    contents = [
        "",
        "\ufeff",
        header,
        header + "\r\n\r\n",
        "\n" + header,
        header.upper() + "\na,b\n",
        "\ufeff" + "\r\n".join([header, "", " ", *lines]),
        header + ",lb_nom,,extra,extra\nu,S,,first,,,,,,,second,,,\n",
        _to_csv(list(SOURCE_COLUMNS), rng.sample(observations, 150), "\n"),
    ]
    for _ in range(6):
        columns = list(
            dict.fromkeys([*rng.sample(SOURCE_COLUMNS, 12), *REQUIRED_COLUMNS[1:]])
        )
        contents.append(
            _to_csv(columns, rng.sample(observations, 25), rng.choice(["\n", "\r\n"]))
        )
    return [
        {
            "file_name": "extract.csv",
            "received_at": moment(rng.randrange(9)),
            "content": content,
        }
        for content in contents + rng.choices(contents, k=6)
    ]


def _generate_requests() -> list[dict]:
    filters = [
        (None, None, None),
        (" , ", "", " ,"),
        ("R1", None, None),
        ("R1,R1 ", "", ""),
        ("%", "%", None),
        ("VOR\\_20,KEL_202", None, None),
        ("VOR\\", None, None),
        ("\\VOR-, k\\\\s", None, None),
        ("two_lines,_ x", None, None),
        ("[a-z]+,(", None, None),
        (None, "d'Ambrulec,quervalin", None),
        ("VOR", "Quervalin", "2019-06-15, 2022-05-21"),
        (None, None, "1500-03-01"),
        (None, None, "1999-01-01"),
        *(
            (None, None, day)
            for day in ("2023-02-29", "2019-6-15", "20190615", "0000-01-01")
        ),
    ]
    return [
        dict(zip(("surveys", "observers", "dates"), request)) for request in filters
    ]


def _generate_checklist(rng: random.Random) -> list[dict]:
    names = [
        *TAXA[:30],
        TAXA[0],
        "Erica",
        "abies",
        "ab",
        "🌿 y",
        "x" * 399,
        *"ABCDEFGHIJKL",
    ]
    # Ids 2 to 12 form a synonym chain, 13 points into a cycle, and 17 has a dangling reference.
    synonyms = {taxon_id: taxon_id + 1 for taxon_id in (*range(2, 12), 13, 14, 15)}
    synonyms |= {16: 14, 17: 999, 18: 18, 19: 31}
    # Ids 37 to 45 form a parent chain, and 46 to 48 form a parent cycle.
    parents = {taxon_id: taxon_id + 1 for taxon_id in (*range(37, 45), 46, 47)} | {
        45: None,
        48: 46,
        1: 1,
    }
    return [
        {
            "taxon_name": name,
            "taxon_rank": "species",
            "parent_id": parents.get(taxon_id, rng.choice([None, 999, 37, 37, 40, 46])),
            "synonym_of": synonyms.get(taxon_id),
            "life_form": rng.choice([None, "tree", "herb", "herb", "moss"]),
            "watch_status": rng.choice([None, "protected", "invasive"]),
            **{
                trait: rng.choice([None, 1, 5, 9])
                for trait in ("light", "moisture", "reaction")
            },
        }
        for taxon_id, name in enumerate(names, start=1)
    ]


def _generate_locations(rng: random.Random) -> list[dict]:
    def generate_point() -> tuple:
        grid_point = (rng.randrange(-8, 8) * 150, rng.randrange(-8, 8) * 200)
        random_point = (rng.randrange(-4000, 4000), rng.randrange(-4000, 4000))
        edge_case = rng.choice(
            [(None, 5), (5, None), (2**31 - 1, -(2**31)), (-(2**31), 2**31 - 1)]
        )
        return rng.choice(
            [(0, 0)] * 3 + [grid_point] * 3 + [random_point] * 2 + [edge_case]
        )

    surveys = [
        *SURVEYS,
        *DUPLICATE_SURVEYS,
        *rng.choices(SURVEYS, k=20),
        None,
        "unknown",
        *["R1"] * 40,
    ]
    return [
        {
            "numero_releve": survey,
            "plot_code": rng.choice(["P1", "P1", "P2", "", None, None]),
        }
        | dict(zip(("x_m", "y_m"), generate_point()))
        for survey in surveys
    ]


def _generate_habitat_labels(rng: random.Random) -> list[dict]:
    surveys = [
        *rng.choices(SURVEYS + DUPLICATE_SURVEYS, k=90),
        "no taxa",
        "unknown",
        *["R1"] * 40,
    ]
    labels = [
        {"numero_releve": survey, "habitat_code": rng.choice("AABCé")}
        for survey in surveys
    ]
    return [*labels, {"numero_releve": SURVEYS[0], "habitat_code": "alone"}]
