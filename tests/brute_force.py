"""Plain Python reference implementations for verifying the Spark jobs on small tables."""

import datetime
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np

from tests.support import read_stored_rows


@dataclass
class Survey:
    """Attributes of one survey, aggregated from its rows in source order."""

    taxa: set[str] = field(default_factory=set)
    last_taxon: str | None = None
    date: datetime.date | None = None
    altitude: int | None = None
    habitat: str | None = None

    @property
    def is_recent(self) -> bool:
        return self.date is not None and self.date.year >= 2022


def read_surveys(data_dir: str) -> dict[str, Survey]:
    """Return the surveys that have at least one taxon, keyed by survey number."""
    surveys = defaultdict(Survey)
    for row in read_stored_rows(data_dir, "observations"):
        survey = surveys[row["numero_releve"]]
        survey.date = survey.date or row["date_min"]
        if survey.altitude is None and row["altitude_min"] in range(5001):
            survey.altitude = row["altitude_min"]
        if row["lb_nom"] is not None:
            survey.taxa.add(row["lb_nom"])
            survey.last_taxon = row["lb_nom"]
    for label in read_stored_rows(data_dir, "habitat_labels"):
        surveys[label["numero_releve"]].habitat = label["habitat_code"]
    return {
        name: survey
        for name, survey in surveys.items()
        if name is not None and survey.taxa
    }


def build_dense_matrix(surveys: dict[str, Survey]) -> tuple[np.ndarray, list[str]]:
    """Return the presence matrix, with rows ordered as in ``surveys``, and each column's taxon."""
    taxa = sorted({taxon for survey in surveys.values() for taxon in survey.taxa})
    rows = [[taxon in survey.taxa for taxon in taxa] for survey in surveys.values()]
    return np.array(rows, dtype=float), taxa


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = prev_costs[column] + (left_char != right_char)
            costs.append(
                min(prev_costs[column + 1] + 1, costs[-1] + 1, substitution_cost)
            )
    return costs[-1]
