"""Detect benchmark items in documents, including variants with changed numbers, names or units.

Documents and items are tokenized into templates and split into sliding windows, which are joined on
their hashes. Each window is also hashed verbatim, so exact copies are found regardless of which
capitalized words are treated as names. Matches at similar offsets are grouped into one occurrence
of an item. Its tokens are aligned one-to-one and its slots are checked for consistency: a
reparameterized question must replace every instance of an old value with the same new value.

A Bloom filter of the benchmark windows removes nearly all corpus windows before the join. Its size
is capped, so an oversized benchmark only raises the false positive rate. Common phrases, such as
"which of the following is", do not cause a cross product of the documents and items that use them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.llm.arrays import expand_ranges, is_run_start
from vegloom.llm.batches import MEGABYTE, Columns, to_list_array, flat_map_texts
from vegloom.llm.pieces import split_lines, windows
from vegloom.llm.rows import salted_join, row_key, anti_join_on_key
from vegloom.llm.templates import LITERAL, NAME, TemplateTokens, tokenize_templates

# The Bloom filter uses one 64-bit word per window, clamped to this range (1 to 32 MiB).
BLOOM_FILTER_WORDS_RANGE = (2**17, 2**22)
# A template window with fewer literal tokens than this would match any table or list of names.
MIN_LITERALS = 2
# A window seen more often than this on both sides is a common phrase. This does not affect recall.
COMMON_PHRASE_COUNT = 16
# Items with fewer tokens than this could appear in any sentence, so they must match whole lines.
MIN_INLINE_TOKENS = 3

_PROBE_SHIFTS = (0, 32)
_WINDOWS_SCHEMA = (
    "hash long, position long, n_tokens long, tokens array<long>, kinds array<byte>"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying an occurrence of an item as a leak. Lengths are in tokens.

    An occurrence is a leak if ``min_verbatim`` consecutive tokens match exactly, or if its slots
    are consistent and its template matches. A template match requires either ``min_run``
    consecutive tokens, or both ``min_coverage`` of the item and ``min_matched`` tokens. An item
    shorter than a length threshold must match in full. Insertions and deletions of up to
    ``max_drift`` tokens do not split an occurrence. Items shorter than ``window`` only match
    verbatim, and items of one or two tokens must also occupy a whole line.
    """

    window: int = 5
    min_verbatim: int = 13
    min_matched: int = 10
    min_coverage: float = 0.6
    max_drift: int = 4
    min_run: int = 13


def find_occurrences(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find every place where a document shares windows with a ``benchmark(item_id, text)`` item.

    The result has ``doc_id``, ``item_id``, ``coverage``, ``n_verbatim``, ``n_changed_slots``,
    ``consistent``, ``leak`` and the document's ``key``. Items and documents that are null or
    have no tokens match nothing. Duplicate items and rows are counted once. Document-item
    pairs that share only common phrases, too few to count as a leak, are omitted.
    """
    item = F.struct("item_id", F.xxhash64("text").alias("content")).alias("item")
    item_windows = stage(
        flat_map_texts(
            benchmark.select("item_id", "text").distinct(),
            item,
            lambda texts: _extract_template_windows(
                texts, rules.window, range(1, rules.window)
            ),
            _WINDOWS_SCHEMA,
        )
    )
    widths_df = (
        item_windows.where(F.col("n_tokens") < rules.window)
        .select("n_tokens")
        .distinct()
    )
    short_widths = [width for (width,) in widths_df.collect()]
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_windows))
    doc_windows = flat_map_texts(
        docs,
        row_key(),
        lambda texts: _extract_template_windows(
            texts, rules.window, short_widths, bloom.value
        ),
        _WINDOWS_SCHEMA,
        4 * MEGABYTE,
    ).select(
        "key", "hash", F.col("position").alias("at"), F.col("tokens").alias("found")
    )
    matches = _match_windows(stage(doc_windows.distinct()), item_windows, rules)
    return _classify_occurrences(_align_matches(matches, rules.max_drift), rules)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_ids, coverage, n_changed_slots)`` per row.

    The last two columns are the maximum over the row's leaks, or 0 if it has none. Ties between
    alignments are broken by preferring consistent ones, then the fewest changed slots.

    Null and empty texts are never flagged, and long texts are not truncated. Rows with null ids
    and duplicate rows are preserved. Other columns are ignored, regardless of their names. Empty
    input gives an empty result, and an empty benchmark flags nothing.
    """
    leaks = (
        find_occurrences(docs, benchmark, rules)
        .where("leak")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.max("n_changed_slots").alias("n_changed_slots"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array())
    return (
        docs.select("doc_id", row_key())
        .join(leaks, "key", "left")
        .select(
            "doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.size(item_ids).alias("n_items"),
            item_ids.alias("item_ids"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("n_changed_slots", F.lit(0)).alias("n_changed_slots"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns."""
    return anti_join_on_key(
        docs, row_key(), find_occurrences(docs, benchmark, rules).where("leak")
    )


def _extract_template_windows(
    texts: pa.Array,
    width: int,
    short_widths: Sequence[int],
    bloom: np.ndarray | None = None,
) -> tuple[np.ndarray, Columns]:
    """Return the source text index and ``_WINDOWS_SCHEMA`` columns of each window.

    With ``bloom``, the texts are documents and only windows that pass the filter are kept. Without
    it, they are benchmark items, and a short window is kept only if it spans the whole item.
    """
    lines = split_lines(texts)
    tokens = tokenize_templates(lines.values)
    text_idx = lines.owner[tokens.owner]
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    n_tokens, window_groups = np.diff(offsets), []
    for size, starts, hashes in _hash_windows(tokens, text_idx, width, short_widths):
        if bloom is not None:
            for shift in _PROBE_SHIFTS:
                probe = hashes >> shift
                is_set = (
                    bloom[(probe >> 6) & (len(bloom) - 1)] >> (probe & 63)
                ) & 1 == 1
                starts, hashes = starts[is_set], hashes[is_set]
        elif size < width:
            is_whole_item = n_tokens[text_idx[starts]] == size
            starts = starts[is_whole_item]
            hashes = hashes[is_whole_item]
        window_groups.append((starts, np.full(len(starts), size), hashes))

    starts, widths, hashes = map(np.concatenate, zip(*window_groups))
    _, token_idx = expand_ranges(starts, widths)
    return text_idx[starts], {
        "hash": hashes.view(np.int64),
        "position": starts - offsets[text_idx[starts]],
        "n_tokens": n_tokens[text_idx[starts]],
        "tokens": to_list_array(tokens.values[token_idx].view(np.int64), widths),
        "kinds": to_list_array(tokens.kinds[token_idx], widths),
    }


def _hash_windows(
    tokens: TemplateTokens,
    text_idx: np.ndarray,
    width: int,
    short_widths: Sequence[int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(width, starts, hashes)`` for verbatim, template and short windows."""
    starts, verbatim_hashes = windows(tokens.values, text_idx, width)
    yield width, starts, verbatim_hashes

    _, template_hashes = windows(tokens.canonical(), text_idx, width)
    literal_cumsum = np.concatenate([[0], np.cumsum(tokens.kinds == LITERAL)])
    n_literals = literal_cumsum[starts + width] - literal_cumsum[starts]
    is_template = (n_literals >= MIN_LITERALS) & (n_literals < width)
    yield width, starts[is_template], template_hashes[is_template]

    for size in short_widths:
        starts, hashes = windows(tokens.values, text_idx, size)
        starts_line = np.append(is_run_start(tokens.owner), True)
        is_valid = (size >= MIN_INLINE_TOKENS) | (
            starts_line[starts] & starts_line[starts + size]
        )
        yield size, starts[is_valid], hashes[is_valid]


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    min_words, max_words = BLOOM_FILTER_WORDS_RANGE
    n_words = min(max(1 << item_windows.count().bit_length(), min_words), max_words)
    probes = F.array(*(F.shiftrightunsigned("hash", shift) for shift in _PROBE_SHIFTS))
    words = (
        item_windows.select(F.explode(probes).alias("probe"))
        .groupBy(F.shiftrightunsigned("probe", 6).bitwiseAND(n_words - 1).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(probe & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.uint64)
    bloom[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bloom


def _match_windows(
    doc_windows: DataFrame, item_windows: DataFrame, rules: LeakRules
) -> DataFrame:
    """Join document and item windows on their hash for every pair that could be a leak.

    Filler phrases are only joined for candidate pairs that already match on another window.
    The joins are salted so that a hot window or item does not skew a single task.
    """
    fillers = stage(_find_filler_phrases(doc_windows, item_windows, rules))
    seeds = item_windows.join(fillers, ["item", "hash"], "left_anti")
    seed_hits = salted_join(doc_windows, seeds, "hash", ("key", "item"))
    pairs = stage(seed_hits.select("key", "item").distinct())
    filler_hits = salted_join(pairs, fillers, "item", ("key", "hash")).join(
        doc_windows, ["key", "hash"]
    )
    return seed_hits.unionByName(filler_hits)


def _find_filler_phrases(
    doc_df: DataFrame, item_df: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the common-phrase windows of items where those alone cannot add up to a leak."""

    def hot_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("hash")
            .count()
            .where(F.col("count") > COMMON_PHRASE_COUNT)
            .drop("count")
        )

    common_df = item_df.join(
        hot_keys(doc_df).join(hot_keys(item_df), "hash"), "hash", "left_semi"
    )
    covered_position = F.explode(
        F.sequence("position", F.col("position") + (rules.window - 1))
    )
    positions = F.collect_set("position")
    below_threshold_df = (
        common_df.select("item", "n_tokens", covered_position.alias("position"))
        .groupBy("item", "n_tokens")
        .agg(
            F.size(positions).alias("n_matched"), _longest_run(positions).alias("n_run")
        )
        .withColumn("n_verbatim", F.col("n_run"))
        .where(~_is_leak(rules, consistent=F.lit(True)))
    )
    return common_df.join(below_threshold_df, "item", "left_semi")


def _align_matches(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group matches into occurrences per document and item, with one row per aligned token pair.

    A repetitive template also matches when shifted, so an occurrence can have several alignments,
    each one-to-one and order-preserving. Each offset gives one ungapped alignment. An additional
    gapped alignment, with a null ``alignment`` value, allows insertions and deletions by keeping
    every token as close as possible to the offset with the most matches.
    """
    pair_keys = ["key", "item"]
    offset = F.col("offset")
    by_offset = Window.partitionBy(pair_keys).orderBy(offset)
    doc_pos = F.col("position") + offset
    occurrence = Window.partitionBy(*pair_keys, "occurrence")
    by_position = occurrence.orderBy("position")
    drift = F.struct(F.abs(offset - F.col("main")), offset)
    prev_max_pos = F.max(F.when(F.col("is_nearest"), doc_pos)).over(
        by_position.rangeBetween(Window.unboundedPreceding, -1)
    )
    in_gapped_alignment = F.col("is_nearest") & (
        doc_pos > F.coalesce(prev_max_pos, F.lit(-1))
    )
    return (
        matches.withColumn("offset", F.col("at") - F.col("position"))
        .withColumn("is_new", offset - F.lag(offset).over(by_offset) > max_drift)
        .withColumn("occurrence", F.count_if("is_new").over(by_offset))
        .withColumn("verbatim", F.col("tokens") == F.col("found"))
        .select("*", F.posexplode("kinds").alias("step", "kind"))
        .withColumns(
            {
                "position": F.col("position") + F.col("step"),
                "old": F.get("tokens", "step"),
                "new": F.get("found", "step"),
            }
        )
        .groupBy(
            *pair_keys,
            "occurrence",
            "n_tokens",
            offset,
            "position",
            "kind",
            "old",
            "new"
        )
        .agg(F.bool_or("verbatim").alias("verbatim"))
        .withColumn(
            "support", F.count("*").over(occurrence.orderBy(offset).rangeBetween(0, 0))
        )
        .withColumn(
            "main", F.max_by(offset, F.struct("support", offset)).over(occurrence)
        )
        .withColumn(
            "is_nearest", drift == F.min(drift).over(by_position.rangeBetween(0, 0))
        )
        .withColumn("follows", in_gapped_alignment)
        .withColumn(
            "alignment",
            F.expr("explode(if(follows, array(offset, NULL), array(offset)))"),
        )
    )


def _longest_run(positions: Column) -> Column:
    """Return the length of the longest run of consecutive integers in a set."""

    def make_state(last: Column, run: Column, longest: Column) -> Column:
        return F.struct(last.alias("last"), run.alias("run"), longest.alias("longest"))

    def update_state(acc: Column, position: Column) -> Column:
        run = F.when(position == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return make_state(position, run, F.greatest(run, acc["longest"]))

    initial_state = make_state(F.lit(-1).cast("long"), F.lit(0), F.lit(0))
    return F.aggregate(F.sort_array(positions), initial_state, update_state)["longest"]


def _is_leak(rules: LeakRules, consistent: Column) -> Column:
    """Check ``n_matched``, ``n_run`` and ``n_verbatim`` against the rules, given ``n_tokens``."""

    def meets(col_name: str, threshold: int) -> Column:
        return F.col(col_name) >= F.least("n_tokens", F.lit(threshold))

    is_covered = F.col("n_matched") / F.col("n_tokens") >= rules.min_coverage
    is_match = meets("n_run", rules.min_run) | (
        is_covered & meets("n_matched", rules.min_matched)
    )
    return meets("n_verbatim", rules.min_verbatim) | (consistent & is_match)


def _classify_occurrences(aligned: DataFrame, rules: LeakRules) -> DataFrame:
    def count_distinct(condition: Column, *columns: str) -> Column:
        return F.size(F.collect_set(F.when(condition, F.struct(*columns))))

    is_slot = F.col("kind") != LITERAL
    is_name = F.col("kind") == NAME
    slots_consistent = count_distinct(is_slot, "old", "new") == count_distinct(
        is_slot, "old"
    )
    names_distinct = count_distinct(is_name, "old") == count_distinct(is_name, "new")
    group_keys = ["key", "item", "occurrence"]
    alignments = aligned.groupBy(*group_keys, "alignment", "n_tokens").agg(
        count_distinct(F.lit(True), "position").alias("n_matched"),
        _longest_run(F.collect_set("position")).alias("n_run"),
        _longest_run(F.collect_set(F.when(F.col("verbatim"), F.col("position")))).alias(
            "n_verbatim"
        ),
        count_distinct(F.col("old") != F.col("new"), "position").alias(
            "n_changed_slots"
        ),
        (slots_consistent & names_distinct).alias("consistent"),
    )
    ordering = [
        *map(F.desc, ("leak", "n_matched", "consistent")),
        "n_changed_slots",
        "alignment",
    ]
    return (
        alignments.withColumn("leak", _is_leak(rules, F.col("consistent")))
        .withColumn(
            "choice",
            F.row_number().over(Window.partitionBy(group_keys).orderBy(ordering)),
        )
        .where("choice = 1")
        .select(
            "key.doc_id",
            "item.item_id",
            (F.col("n_matched") / F.col("n_tokens")).alias("coverage"),
            "n_verbatim",
            "n_changed_slots",
            "consistent",
            "leak",
            "key",
        )
    )
