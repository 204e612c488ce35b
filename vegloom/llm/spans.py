"""Row-level search and replacement of text spans using built-in Spark functions.

A span is the half-open range ``[start, end)`` in zero-based code points. All operations are roughly
linear in the text length and span count, so one very long document cannot stall a task.
"""

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE, _WIDTH = "UTF-32", 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), body)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost, non-overlapping matches of a pattern as ``(start, end, value)``."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.zip_with(
            matches,
            _prefix_scan(lengths, operator.add),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split(text, pattern))
        return let(gaps_expr, lambda gaps: build_spans(matches, gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def to_fixed_width(text: Column) -> Column:
    """Encode the text as UTF-32, which gives ``slice_fixed_width`` random access."""
    return F.encode(text, _WIDE)


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode code points ``[start, end)`` of a ``to_fixed_width`` text, where ``start >= 0``."""
    slice_bytes = F.substring(encoded, start * _WIDTH + 1, (end - start) * _WIDTH)
    # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), _WIDE)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its ``replacement``.

    Spans must be sorted by start. Overlapping spans are merged and use the first one's replacement.
    """

    def rebuild_text(sorted_spans: Column, encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_fixed_width(encoded, prev_end, span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= prev_end, segment)

        suffix = slice_fixed_width(encoded, F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], F.greatest)
        replaced = let(
            to_fixed_width(text),
            lambda encoded: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, encoded, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, apply_replacements)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the offset at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: merge(
                value, F.coalesce(F.get(acc, index - offset), F.lit(0))
            ),
        )

    def scan(numbers: Column) -> Column:
        last_step = F.length(F.bin(F.size(numbers))) - 1
        return F.aggregate(F.sequence(F.lit(0), last_step), numbers, scan_step)

    return let(values, scan)
