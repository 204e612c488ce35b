"""Detect direct personal identifiers (PII) in text using built-in Spark functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vegloom.llm.spans import find_all, let


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class Identifier:
    """A PII entity type, defined by a Java regex ``pattern`` and an ``accepts`` validator.

    Matches that ``normal`` normalizes to the same value are the same entity. ``clues`` is a
    substring prefilter: texts containing none are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    clues: Sequence[str] = ("",)
    accepts: Callable[[Column], Column] = F.isnotnull
    normal: Callable[[Column], Column] = F.lower


_DIGIT_CHARS = tuple("0123456789")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ("@",),
    ),
    Identifier(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGIT_CHARS, _is_ip_address
    ),
    Identifier(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _DIGIT_CHARS,
        _is_card_number,
        _extract_digits,
    ),
    Identifier(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ("+",),
        _is_phone_number,
        _extract_digits,
    ),
)


def find_identifiers(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return an array of ``(start, rank, end, kind, entity)`` matches, sorted by start and rank.

    ``rank`` is the index of the match's type in ``identifiers``.
    """

    def find_spans(rank: int, identifier: Identifier) -> Column:
        passes_prefilter = F.exists(
            F.lit(list(identifier.clues)), lambda sub: text.contains(sub)
        )
        matches = find_all(text, identifier.pattern)
        spans = F.transform(
            F.filter(matches, lambda match: identifier.accepts(match["value"])),
            lambda match: F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(identifier.kind).alias("kind"),
                identifier.normal(match["value"]).alias("entity"),
            ),
        )
        return F.when(passes_prefilter, spans).otherwise(F.array())

    return F.sort_array(
        F.concat(*(find_spans(*entry) for entry in enumerate(identifiers)))
    )
