"""Detect and redact secrets in text, including multi-part credentials.

Strong parts are reported regardless of context. Weak parts, such as a username, a host or a
high-entropy string, are harmless on their own. They are reported only if an interval join finds a
complementary part nearby in the same scope: an identifier or endpoint needs a secret, and a secret
needs an identifier or endpoint.
"""

import bisect
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.llm.batches import MEGABYTE, Columns, flat_map_texts
from vegloom.llm.rows import row_key, text_or_empty
from vegloom.llm.spans import replace_spans

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Regex rule for one kind of credential part.

    The pattern's single capture group is the value, which must pass ``accepts``. A strong part
    spans the whole match; a weak part spans only the value. Patterns must be compatible with both
    Python's ``re`` and RE2, which is used to prefilter texts.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[str], bool] = bool


def looks_random(value: str) -> bool:
    """Check for mixed case, digits and a Shannon entropy of at least 3.5 bits per character."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    is_mixed = all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return is_mixed and -sum(p * math.log2(p) for p in probabilities) >= 3.5


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_WORD_START_PATTERN = r"(?:^|[^a-z])"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([a-z0-9+/_.=-]+)",
        strong=True,
        accepts=lambda value: len(value) >= 6,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", strong=True),
    Detector("hex", SECRET, r"([0-9a-f]{24,})", strong=True),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i){_WORD_START_PATTERN}(?:user(?:_?name)?|login|uid|account|(?:client|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]+)",
    ),
    Detector("url_user", IDENTIFIER, rf"://([\w.%+-]+):[^{_WHITESPACE_CHARS}/@]+@"),
    Detector("url_password", SECRET, rf"://[\w.%+-]*:([^{_WHITESPACE_CHARS}/@]+)@"),
    Detector(
        "passcode",
        SECRET,
        rf"""(?i){_WORD_START_PATTERN}(?:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT_PATTERN}([^{_WHITESPACE_CHARS}"';,]{{4,}})""",
    ),
    Detector(
        "opaque",
        SECRET,
        rf"""(?:^|[{_WHITESPACE_CHARS}"'=:,(])(/?[\w+-][\w+/-]{{19,}}={{0,2}})""",
        accepts=looks_random,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^{_WHITESPACE_CHARS}/@]*@)?|{_WORD_START_PATTERN}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"((?:(?:[\w-]+\.)+[\w-]+|localhost)(?::[0-9]+)?)",
    ),
)

# A scope ends at a blank line, a line of dashes or a [section] heading.
SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n[\x20\t\r]*(?=\n|---|\[[^\]\n]*\][\x20\t\r]*\n)"
)


def scan_secrets(
    docs: DataFrame, reach: int = 200, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return ``(doc_id, spans, text)`` for each row, with the detected spans and redacted text.

    Spans are ``(start, end, kind, replacement)``, sorted by start and then by detector order.
    Parts are linked if they do not overlap and are at most ``reach`` code points apart, excluding
    code points in other parts. Null text is treated as empty. Each row is scanned independently,
    even with null or duplicate IDs, and duplicate rows are preserved. Long texts are not truncated.
    Other columns are ignored regardless of their names. Empty input yields no rows.
    """
    parts_df = stage(
        flat_map_texts(
            docs,
            row_key(),
            lambda texts: _find_parts(texts, detectors),
            "scope int, start int, detector int, end int, place int",
            4 * MEGABYTE,
        ).distinct()
    )
    is_strong = _lookup_by_detector([detector.strong for detector in detectors])
    parts_df = parts_df.withColumn(
        "is_secret", _lookup_by_detector([d.role == SECRET for d in detectors])
    )
    findings_df = parts_df.where(is_strong).unionByName(
        _find_linked_weak_parts(parts_df.where(~is_strong), parts_df, reach)
    )

    kind = _lookup_by_detector([detector.kind for detector in detectors])
    replacement = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    span = F.struct(
        "start", "end", kind.alias("kind"), replacement.alias("replacement")
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", "detector", span.alias("span")))
    )
    spans_df = findings_df.groupBy("key").agg(sorted_spans["span"].alias("spans"))
    return (
        docs.select("doc_id", row_key(), text_or_empty().alias("text"))
        .join(spans_df, "key", "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "doc_id",
            "spans",
            replace_spans(F.col("text"), F.col("spans")).alias("text"),
        )
    )


def _lookup_by_detector(values: list) -> Column:
    return F.get(F.lit(values), "detector")


def _find_linked_weak_parts(
    weak_parts_df: DataFrame, parts_df: DataFrame, reach: int
) -> DataFrame:
    """Return weak parts with a nearby complementary part, once per matching bucket (``zone``).

    The range join is bucketed by text offset, so each part is compared only with its few
    neighbours, regardless of how many parts are in its scope.
    """
    bucket = F.floor(F.col("place") / (reach + 1))
    bucketed_weak_df = weak_parts_df.withColumn(
        "zone", F.explode(F.sequence(bucket - 1, bucket + 1))
    ).alias("part")
    candidates_df = (
        parts_df.groupBy("key", "scope", "place", "is_secret")
        .agg(F.min("end").alias("first_end"), F.max("start").alias("last_start"))
        .withColumn("zone", bucket)
        .alias("other")
    )
    key_conditions = [
        F.col(f"part.{name}") == F.col(f"other.{name}")
        for name in ("key", "scope", "zone")
    ]
    is_complementary = F.col("part.is_secret") != F.col("other.is_secret")
    is_disjoint = (F.col("first_end") <= F.col("start")) | (
        F.col("last_start") >= F.col("end")
    )
    is_in_range = F.abs(F.col("part.place") - F.col("other.place")) <= reach
    return bucketed_weak_df.join(
        candidates_df,
        [*key_conditions, is_complementary, is_disjoint, is_in_range],
        "left_semi",
    ).drop("zone")


def _find_parts(
    texts: pa.Array, detectors: Sequence[Detector]
) -> tuple[np.ndarray, Columns]:
    has_match = np.column_stack(
        [pc.match_substring_regex(texts, d.pattern) for d in detectors]
    )
    rows = [
        (text_index, *part)
        for text_index in np.flatnonzero(has_match.any(axis=1))
        for part in _iter_parts_with_offsets(
            texts[text_index].as_py(),
            compress(enumerate(detectors), has_match[text_index]),
        )
    ]
    text_indices, *columns = np.array(rows, np.int32).reshape(-1, 6).T
    return text_indices, dict(
        zip(("scope", "start", "detector", "end", "place"), columns)
    )


def _iter_parts_with_offsets(
    text: str, detectors: Iterator[tuple[int, Detector]]
) -> Iterator[tuple[int, ...]]:
    """Yield each part with its offset (``place``), counting only code points outside all parts."""
    offset = max_end = 0
    for scope, start, detector_index, end in sorted(_iter_parts(text, detectors)):
        offset += max(start - max_end, 0)
        max_end = max(max_end, end)
        yield scope, start, detector_index, end, offset


def _iter_parts(
    text: str, detectors: Iterator[tuple[int, Detector]]
) -> Iterator[tuple[int, ...]]:
    """Yield ``(scope, start, detector_index, end)`` for each accepted match.

    Weak parts fully covered by earlier strong parts are skipped.
    """
    scope_boundaries = [
        match.start() for match in SCOPE_BOUNDARY_PATTERN.finditer(text)
    ]
    is_covered = np.zeros(len(text), bool)
    for detector_index, detector in detectors:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            start, end = match.span(0 if detector.strong else 1)
            if detector.accepts(match[1]) and (
                detector.strong or not is_covered[start:end].all()
            ):
                is_covered[start:end] |= detector.strong
                yield bisect.bisect(scope_boundaries, start), start, detector_index, end
