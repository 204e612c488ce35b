"""Export filters on survey number, observer and date.

A filter is a comma-separated string or a list of tokens. A row is kept if it matches at least one
token of every non-empty filter. Filters become simple predicates that Spark pushes down to the
source. Wildcards cannot be pushed down, so only the literal substrings of such tokens are.
"""

import datetime
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from vegloom.functions.parsing import parse_strictly
from vegloom.functions.values import all_of, any_of
from vegloom.sources.tables import require_columns

Tokens = str | Iterable[str] | None

FILTERED_SOURCE_COLUMNS = ("numero_releve", "observateurs", "date_min")

# Matches the same leading and trailing whitespace that str.strip removes.
_TRIM_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


class InvalidDateError(ValueError):
    """Raised when a date token is not a valid date in YYYY-MM-DD format."""


@dataclass(frozen=True)
class ExportFilter:
    """Validated filter tokens. Filters that differ only in token order or duplicates are equal."""

    surveys: tuple[str, ...] = ()
    observers: tuple[str, ...] = ()
    dates: tuple[datetime.date, ...] = ()

    @classmethod
    def parse(
        cls, surveys: Tokens = None, observers: Tokens = None, dates: Tokens = None
    ) -> "ExportFilter":
        """Parse filters from user input. Raises ``InvalidDateError`` for an invalid date."""
        return cls(
            _parse_tokens(surveys),
            _parse_tokens(observers),
            tuple(map(_parse_date, _parse_tokens(dates))),
        )

    @property
    def columns(self) -> list[str]:
        """The source columns that the filter references; empty if it has no tokens."""
        return list(
            compress(
                FILTERED_SOURCE_COLUMNS, (self.surveys, self.observers, self.dates)
            )
        )

    def apply(self, observations: DataFrame) -> DataFrame:
        """Return the matching rows. Raises ``MissingColumnsError`` if a filtered column is absent."""
        return require_columns(observations, self.columns).where(self.condition())

    def condition(self) -> Column:
        """Build the full predicate on observations.

        Survey and observer tokens are case-sensitive substring matches. In a token, ``%`` matches
        any sequence of characters, ``_`` matches one character, and a backslash escapes the next
        character. Dates must equal ``date_min``. Null never matches.
        """
        like_predicates = (
            any_of(matches_token(F.col(column), token) for token in tokens)
            for column, tokens in self._texts().items()
            if any(extract_literals(token) != [token] for token in tokens)
        )
        return all_of([self.source_condition(), *like_predicates])

    def source_condition(self) -> Column:
        """Build a pushdown predicate for Parquet and databases that every matching row satisfies."""
        predicates = [
            any_of(may_match_token(F.col(column), token) for token in tokens)
            for column, tokens in self._texts().items()
            if tokens
        ]
        if self.dates:
            predicates.append(
                F.col("date_min").isin([_date_literal(day) for day in self.dates])
            )
        return all_of(predicates)

    def _texts(self) -> dict[str, tuple[str, ...]]:
        return {"numero_releve": self.surveys, "observateurs": self.observers}


def filter_observations(
    observations: DataFrame,
    surveys: Tokens = None,
    observers: Tokens = None,
    dates: Tokens = None,
) -> DataFrame:
    """Keep the rows that match all three filters. This may keep only part of a survey."""
    return ExportFilter.parse(surveys, observers, dates).apply(observations)


def filter_surveys(observations: DataFrame, surveys: Tokens) -> DataFrame:
    """Keep the rows whose survey number contains one of the tokens."""
    return filter_observations(observations, surveys=surveys)


def filter_observers(observations: DataFrame, observers: Tokens) -> DataFrame:
    """Keep the rows whose full, unsplit observer string contains one of the tokens."""
    return filter_observations(observations, observers=observers)


def filter_dates(observations: DataFrame, dates: Tokens) -> DataFrame:
    """Keep the rows whose start date (``date_min``) is one of the dates."""
    return filter_observations(observations, dates=dates)


def matches_token(text: Column, token: str) -> Column:
    """Check whether the token matches anywhere in ``text``, honouring wildcards and escapes."""
    return F.like(text, F.lit(_like_pattern(token)))


def may_match_token(text: Column, token: str) -> Column:
    """Check whether ``text`` contains every substring from ``extract_literals``, in any order."""
    literals = extract_literals(token)
    return all_of(map(text.contains, literals)) if literals else text.isNotNull()


def extract_literals(token: str) -> list[str]:
    """Return the unescaped literal substrings between a token's wildcards."""
    literals = re.findall(r"(?s)(?:\\.|[^%_\\])+", f"%{token}%")
    return [re.sub(r"(?s)\\(.)", r"\1", literal) for literal in literals]


def parse_token_column(raw_filter: Column) -> Column:
    """Split a column of filter strings into distinct tokens, as ``ExportFilter.parse`` does."""
    raw_tokens = F.split(raw_filter, ",")
    tokens = F.transform(
        raw_tokens, lambda token: F.regexp_replace(token, _TRIM_PATTERN, "")
    )
    return F.array_distinct(F.array_remove(tokens, ""))


def has_valid_dates(dates: Column) -> Column:
    """Check whether ``ExportFilter.parse`` would accept each value in a column of date filters."""
    return dates.isNull() | F.forall(
        parse_token_column(dates),
        lambda token: parse_strictly(token, DateType()).isNotNull(),
    )


def _parse_tokens(raw_filter: Tokens) -> tuple[str, ...]:
    raw_tokens = (
        raw_filter.split(",") if isinstance(raw_filter, str) else raw_filter or ()
    )
    return tuple(sorted({token.strip() for token in raw_tokens} - {""}))


def _parse_date(token: str) -> datetime.date:
    try:
        day = datetime.date.fromisoformat(token)
    except ValueError:
        day = None
    if day is None or day.isoformat() != token:
        raise InvalidDateError(f"{token!r} is not a real date of the form YYYY-MM-DD")
    return day


def _date_literal(day: datetime.date) -> Column:
    return F.expr(f"DATE '{day.isoformat()}'")


def _like_pattern(token: str) -> str:
    """Wrap a token in ``%`` wildcards and drop unnecessary escapes, which Spark rejects."""
    return re.sub(r"(\\[%_\\])|\\", r"\1", f"%{token}%")
