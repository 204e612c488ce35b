"""Labels that a survey database uses for vegetation layers, protocols and abundance classes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from vegloom.schema import ATTRIBUTE_COLUMNS

# Vegetation layers with a fixed sort order in the report, from the canopy down.
TREE_LAYER = "Strate arborée"
SHRUB_LAYER = "Strate arbustive"
HERB_LAYER = "Strate herbacée"
UNSTRATIFIED = "Non stratifié"

# Survey protocols: the first records abundance, the second presence only.
ABUNDANCE_PROTOCOL = "Relevé phytosociologique"
PRESENCE_PROTOCOL = "Relevé phytocénotique"

# Maps the full labels of abundance classes below 1 to their report codes.
SPARSE_CLASS_CODES = {
    "+ : Individus peu abondants, recouvrement inférieur à 5% de la surface": "0.5",
    "i : Individu unique": "0.1",
    "r : Individus très rares, recouvrant moins de 1% de la surface": "0.2",
}


@dataclass(frozen=True)
class Conventions:
    """Configuration for report contents and the interpretation of source labels.

    ``attributes`` are the header rows, whose values are joined with ``separator``. ``scale`` maps
    abundance labels to report codes, for labels that do not start with their code.
    """

    attributes: Sequence[str] = ATTRIBUTE_COLUMNS
    separator: str = ";"
    stratum_order: Sequence[str] = (TREE_LAYER, SHRUB_LAYER, HERB_LAYER, UNSTRATIFIED)
    default_stratum: str = UNSTRATIFIED
    abundance_protocol: str = ABUNDANCE_PROTOCOL
    presence_protocol: str = PRESENCE_PROTOCOL
    scale: Mapping[str, str] = field(default_factory=SPARSE_CLASS_CODES.copy)


DEFAULT_CONVENTIONS = Conventions()
