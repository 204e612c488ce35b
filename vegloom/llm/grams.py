"""Executor-side search for words at edit distance 1, using n-grams and inverted list merging.

Words are padded at both ends, so prefixes and suffixes also form grams. The gram at each position
is extended while the dictionary marks it as frequent, and a gram contained in the previous one is
dropped. An edit can therefore affect only the grams that cover its position, and a following gram
that the new character makes part of a longer one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from vegloom.llm.arrays import slice_by_weight, expand_ranges, is_run_start
from vegloom.llm.pieces import combine_hashes, utf8_bytes

# Maximum number of gram lookups per batch of candidate pairs.
_LOOKUPS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Letters:
    """A flat array of the words' code points, incremented by one, with zero padding around each."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    padding: int

    @classmethod
    def of(cls, words: pa.Array, padding: int) -> "Letters":
        """Encode and pad ``words``, which must not contain null or empty values."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths + padding) - lengths
        codes = np.zeros(lengths.sum() + padding * (len(words) + 1), np.uint32)
        utf32_bytes = utf8_bytes(words)[0].tobytes().decode().encode("utf-32-le")
        codes[expand_ranges(starts, lengths)[1]] = np.frombuffer(utf32_bytes, "<u4") + 1
        return cls(codes, starts, lengths, padding)

    def substrings(self, min_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length from ``min_length`` to ``padding`` with all its substring hashes."""
        hashes = np.ones(len(self.codes) - self.padding, np.uint64)
        for length in range(1, self.padding + 1):
            hashes = combine_hashes(hashes, self.codes[length - 1 :][: len(hashes)])
            if length >= min_length:
                yield length, hashes.view(np.int64)

    def one_edit_apart(self, short: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Check which word pairs are at edit distance 1.

        The words must differ, and ``long`` must be as long as ``short`` or one character longer.
        """
        lengths = self.lengths[short]
        length_diff = self.lengths[long] - self.lengths[short]
        pair, pos = expand_ranges(np.zeros_like(lengths), lengths)
        chars = self.codes[self.starts[short][pair] + pos]
        long_pos = self.starts[long][pair] + pos
        offsets = np.cumsum(lengths) - lengths
        left_mismatches = np.where(chars != self.codes[long_pos], pos, lengths[pair])
        right_mismatches = np.where(
            chars != self.codes[long_pos + length_diff[pair]], pos, -1
        )
        first_mismatch = np.minimum.reduceat(left_mismatches, offsets)
        return (
            np.maximum.reduceat(right_mismatches, offsets) + length_diff
            <= first_mismatch
        )


@dataclass(frozen=True)
class Grams:
    """The grams of a batch of words, grouped by word.

    ``rank`` orders grams from rare to frequent, consistently across batches. An edit can affect
    a gram only if its position in ``letters`` is in the range ``[low, high)``.
    """

    letters: Letters
    word: np.ndarray
    hashes: np.ndarray
    rank: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def max_affected(self) -> np.ndarray:
        """Return the maximum number of grams that a single edit can remove from each word."""
        size = len(self.letters.codes)
        deltas = np.bincount(self.low, minlength=size) - np.bincount(
            self.high, minlength=size
        )
        return np.maximum.reduceat(np.cumsum(deltas), self.letters.starts)

    def rarest(self, rank: np.ndarray) -> np.ndarray:
        """Return the indices of each word's lowest-ranked grams, for prefix filtering.

        Grams are selected until no single edit can affect all of them. This takes at most
        ``max_affected + 1`` grams, and two words one edit apart share at least one of them. A
        word's first gram is all padding and never affected, so such a prefix always exists.
        """
        order = np.argsort(self.word * (rank.max() + 1) + rank)
        word_offset = self.word * len(self.letters.codes)
        min_high = np.minimum.accumulate(self.high[order] - word_offset) + word_offset
        ranges_overlap = np.maximum.accumulate(self.low[order]) < min_high
        in_prefix = is_run_start(self.word) | np.roll(ranges_overlap, 1)
        return order[in_prefix & is_run_start(self.word, rank[order])]


@dataclass(frozen=True)
class GramDictionary:
    """Counts of ``frequent`` substrings, indexed by hash. Their choice does not affect recall."""

    shortest: int
    longest: int
    frequent: pd.Series

    def decompose(self, words: pa.Array) -> Grams:
        """Split a non-empty array of words into variable-length grams."""
        letters = Letters.of(words, self.longest)
        word_idx = np.repeat(np.arange(len(words)), letters.lengths + self.longest)
        hashes = np.zeros_like(word_idx)
        lengths = np.zeros_like(word_idx)
        active = np.arange(len(word_idx))
        for length, substring_hashes in letters.substrings(self.shortest):
            hashes[active], lengths[active] = substring_hashes[active], length
            active = active[self.frequent.index.get_indexer(hashes[active]) >= 0]

        ends = np.arange(len(word_idx)) + lengths
        starts = np.flatnonzero(is_run_start(word_idx) | (ends > np.roll(ends, 1)))
        word_start = letters.starts[word_idx[starts]]
        word_end = word_start + letters.lengths[word_idx[starts]]
        low = np.clip(starts - (lengths[starts] < self.longest), word_start, word_end)
        gram_ids, unique_hashes = pd.factorize(hashes[starts])
        counts = self.frequent.reindex(unique_hashes, fill_value=0).to_numpy()
        rank = np.argsort(np.lexsort((unique_hashes, counts)))[gram_ids]
        return Grams(
            letters,
            word_idx[starts],
            hashes[starts],
            rank,
            low,
            np.clip(ends[starts], word_start, word_end),
        )


def merge_inverted_lists(
    grams: Grams, tile_ids: np.ndarray, block_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word pairs within a tile that share enough grams to be one edit apart.

    Each tile has its own inverted lists. Only a word's shortest lists are scanned, and the
    resulting candidates are looked up in the rest. All words in a tile contain its blocking gram,
    whose hash is given per word in ``block_keys``. A pair that also shares a rarer gram is left to
    that gram's tile. The shorter word of each pair comes first.
    """
    n_words = len(tile_ids)
    list_ids, list_keys = pd.factorize(
        tile_ids[grams.word] * (grams.rank.max() + 1) + grams.rank
    )
    list_size_rank = np.argsort(np.argsort(np.bincount(list_ids), kind="stable"))
    prefix = grams.rarest(list_size_rank[list_ids])

    postings, gram_idx = np.unique(
        grams.word * len(list_keys) + list_ids, return_index=True
    )
    n_grams = np.bincount(grams.word[gram_idx], minlength=n_words)
    offsets = np.cumsum(n_grams) - n_grams
    min_shared = n_grams - grams.max_affected()
    is_block_key = grams.hashes == block_keys[grams.word]
    block_rank = np.zeros(n_words, np.int64)
    block_rank[grams.word[is_block_key]] = grams.rank[is_block_key]
    posting_list_ids = list_ids[gram_idx]
    is_rarer = (grams.rank < block_rank[grams.word])[gram_idx]

    for short, long in _iter_candidate_pairs(
        grams.word[prefix], list_ids[prefix], grams.letters.lengths
    ):
        pair_idx, posting_idx = expand_ranges(offsets[short], n_grams[short])
        probes = long[pair_idx] * len(list_keys) + posting_list_ids[posting_idx]
        is_shared = (
            postings.take(np.searchsorted(postings, probes), mode="clip") == probes
        )
        passes = np.bincount(pair_idx, is_shared) >= np.maximum(
            min_shared[short], min_shared[long]
        )
        passes[pair_idx[is_shared & is_rarer[posting_idx]]] = False
        yield short[passes], long[passes]


def _iter_candidate_pairs(
    word_idx: np.ndarray, list_ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of word pairs that share a list and differ in length by at most one."""
    keys = list_ids * (lengths.max() + 2) + lengths[word_idx]
    order = np.argsort(keys, kind="stable")
    next_pos = np.argsort(order) + 1
    n_candidates = np.searchsorted(keys[order], keys + 1, side="right") - next_pos
    lookup_costs = (
        np.bincount(word_idx, n_candidates, len(lengths)).astype(np.int64) * lengths
    )
    for word_batch in slice_by_weight(lookup_costs, _LOOKUPS_PER_BATCH):
        batch = slice(*np.searchsorted(word_idx, [word_batch.start, word_batch.stop]))
        posting, candidate = expand_ranges(next_pos[batch], n_candidates[batch])
        pairs = np.sort(
            word_idx[batch][posting] * len(lengths) + word_idx[order[candidate]]
        )
        yield np.divmod(pairs[is_run_start(pairs)], len(lengths))
