"""Flat-array representations of the words, lines and hashed n-grams in a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Pieces:
    """Flattened pieces (such as words or lines) in order, with each one's text index in ``owner``."""

    values: pa.Array
    owner: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, lists: pa.ListArray) -> "Pieces":
        """Flatten a list array that holds one list per text."""
        text_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        return cls(lists.flatten(), text_idx, len(lists))

    def where(self, mask: np.ndarray) -> "Pieces":
        """Filter the pieces with a boolean mask."""
        return Pieces(self.values.filter(mask), self.owner[mask], self.n_texts)

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum integer ``weights`` per text, or count the pieces per text if none are given."""
        return np.bincount(self.owner, weights, self.n_texts).astype(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each piece in code points."""
        return pc.utf8_length(self.values).to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each piece, deterministic across tasks."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty strings."""
    pieces = Pieces.of(pc.ascii_split_whitespace(texts))
    return pieces.where(pc.binary_length(pieces.values).to_numpy() > 0)


def split_lines(texts: pa.Array) -> Pieces:
    """Split texts on line feeds, keeping blank lines. Every text has at least one line."""
    return Pieces.of(pc.split_pattern(texts, "\n"))


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the ``len(strings) + 1`` boundary offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_mask(byte_values: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into one well-mixed hash. Argument order matters."""
    mixed = first.astype(np.uint64)
    for other in others:
        mixed *= _GOLDEN_RATIO_64
        mixed += other
    mixed = (mixed ^ (mixed >> 30)) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def windows(
    hashes: np.ndarray, text_idx: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each n-gram of ``width`` pieces within a single text."""
    n_windows = max(len(hashes) - width + 1, 0)
    starts = np.flatnonzero(text_idx[:n_windows] == text_idx[width - 1 :])
    return (
        starts,
        combine_hashes(
            *(hashes[offset : offset + n_windows] for offset in range(width))
        )[starts],
    )


def flag_repeated_ngrams(
    hashes: np.ndarray, text_idx: np.ndarray, width: int
) -> np.ndarray:
    """Flag each word covered by an n-gram of ``width`` words that repeats within its text."""
    starts, ngram_hashes = windows(hashes, text_idx, width)
    _, ngram_idx, counts = np.unique(
        combine_hashes(text_idx[starts], ngram_hashes),
        return_inverse=True,
        return_counts=True,
    )
    is_covered = np.zeros(len(hashes), bool)
    is_covered[starts[counts[ngram_idx] > 1, None] + np.arange(width)] = True
    return is_covered


def flag_duplicates(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Flag each piece that duplicates an earlier one in the same text."""
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[np.unique(combine_hashes(text_idx, hashes), return_index=True)[1]] = (
        False
    )
    return is_duplicate
