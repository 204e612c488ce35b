"""Sixteen synthetic observations covering every report rule, and their hand-computed report."""

import datetime

from pyspark.sql import DataFrame, SparkSession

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
    make_observation,
    table,
)
from vegloom.schema import REQUIRED_COLUMNS

MOSS = "Strate muscinale"
DWARF = "Strate sous-arbustive"


def _make_site(observer: str | None, iso_date: str, altitude: int | None) -> dict:
    date = datetime.date.fromisoformat(iso_date)
    return {"observateurs": observer, "date_min": date, "altitude_min": altitude}


_R2 = _make_site("Martin", "2024-05-02", 300)
_R10 = _make_site("Martinez", "2024-05-03", None)
_R1 = _make_site(None, "2024-06-01", 120)
_R3 = _make_site("Durand", "2024-06-01", 80)
_R4 = _make_site("Petit", "2024-07-14", 950)

ROWS = [
    make_observation("R2", "Poa annua", SPARSE_LABEL, **_R2),
    make_observation("R2", "Quercus robur", "4 : 50-75%", TREE, **_R2)
    | {"observateurs": "Durand"},
    make_observation("R2", "Quercus robur", "2 : 5-25%", TREE, **_R2),
    make_observation("R2", "Poa annua", SPARSE_LABEL, **_R2),
    make_observation("R2", "Quercus robur", SINGLE_INDIVIDUAL_LABEL, SHRUB, **_R2),
    make_observation("R2", "Hedera helix", RARE_LABEL, None, **_R2),
    make_observation("R10", "Poa annua", None, HERB, PRESENCE_PROTOCOL, **_R10),
    make_observation(
        "R10", "Hedera helix", "5 : 75-100%", UNSTRATIFIED, PRESENCE_PROTOCOL, **_R10
    ),
    make_observation("R1", "Carex nigra", None, **_R1),
    make_observation("R1", "Carex nigra", "3 : 25-50%", **_R1),
    make_observation("R1", "Sphagnum palustre", "2a", MOSS, **_R1),
    make_observation("R1", "Calluna vulgaris", "+", DWARF, **_R1),
    make_observation("R3", "Poa annua", "3 : 25-50%", HERB, "Autre", **_R3),
    make_observation("R3", "Fagus sylvatica", None, TREE, None, **_R3),
    make_observation("R4", None, None, None, **_R4),
    make_observation(None, "Urtica dioica", "1 : 1-5%", **_R4),
]

SHEET = [
    ["", "numero_releve", "R2", "R10", "R1", "R3", "R4"],
    ["", "observateurs", "Martin;Durand", "Martinez", "", "Durand", "Petit"],
    [
        "",
        "date_min",
        "2024-05-02",
        "2024-05-03",
        "2024-06-01",
        "2024-06-01",
        "2024-07-14",
    ],
    ["", "altitude_min", "300", "", "120", "80", "950"],
    [
        "",
        "type_releve",
        ABUNDANCE_PROTOCOL,
        PRESENCE_PROTOCOL,
        ABUNDANCE_PROTOCOL,
        "Autre",
        ABUNDANCE_PROTOCOL,
    ],
    ["", "", "", "", "", "", ""],
    [TREE, "Fagus sylvatica", "", "", "", "", ""],
    [TREE, "Quercus robur", "4", "", "", "", ""],
    [SHRUB, "Quercus robur", "0.1", "", "", "", ""],
    [HERB, "Carex nigra", "", "", "0", "", ""],
    [HERB, "Poa annua", "0.5", "1", "", "3 : 25-50%", ""],
    [HERB, "Urtica dioica", "", "", "", "", ""],
    [UNSTRATIFIED, "Hedera helix", "0.2", "1", "", "", ""],
    [DWARF, "Calluna vulgaris", "", "", "+", "", ""],
    [MOSS, "Sphagnum palustre", "", "", "2", "", ""],
]


def example(spark: SparkSession) -> DataFrame:
    """Return the example observations as a DataFrame with only five of the attribute columns."""
    return table(spark, "observations", ROWS).select("src_seq", *REQUIRED_COLUMNS, *_R2)
