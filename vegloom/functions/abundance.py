"""Map cover-abundance labels to report codes, numeric weights and cover percentages."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from vegloom.conventions import (
    ABUNDANCE_PROTOCOL,
    PRESENCE_PROTOCOL,
    DEFAULT_CONVENTIONS,
    Conventions,
)
from vegloom.functions.values import map_values

# Codes for a plant recorded without an abundance class.
NOT_ESTIMATED = "0"
PRESENT = "1"

# Typical ground cover of each code, in percent.
COVER_PERCENT = {
    "0.1": 0.1,
    "0.2": 0.2,
    "0.5": 0.5,
    "1": 3.0,
    "2": 15.0,
    "3": 37.5,
    "4": 62.5,
    "5": 87.5,
}
SCALE_CODES = (NOT_ESTIMATED, *COVER_PERCENT)


def cover_code(
    label: Column, scale: Mapping[str, str] = DEFAULT_CONVENTIONS.scale
) -> Column:
    """Look up a label's code in ``scale``, falling back to its first character, or 0 if null."""
    return F.coalesce(
        map_values(label, scale), F.substring(label, 1, 1), F.lit(NOT_ESTIMATED)
    )


def cell_value(
    protocol: Column, label: Column, conventions: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    """Return the report value: a cover code for abundance, 1 for presence, else the raw label."""
    return (
        F.when(
            protocol == conventions.abundance_protocol,
            cover_code(label, conventions.scale),
        )
        .when(protocol == conventions.presence_protocol, PRESENT)
        .otherwise(label)
    )


def weight_tenths(protocol: Column, label: Column) -> Column:
    """Return a record's code in integer tenths, so sums are exact, or null if not on the scale."""
    tenths_by_code = {code: round(10 * float(code)) for code in COVER_PERCENT}
    return F.when(
        protocol == ABUNDANCE_PROTOCOL, map_values(cover_code(label), tenths_by_code)
    ).when(protocol == PRESENCE_PROTOCOL, tenths_by_code[PRESENT])


def cover_percent(protocol: Column, label: Column) -> Column:
    """Return a record's ground cover percentage, or null if its abundance was not estimated."""
    return F.when(
        protocol == ABUNDANCE_PROTOCOL, map_values(cover_code(label), COVER_PERCENT)
    )
