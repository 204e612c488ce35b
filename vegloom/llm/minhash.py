"""Executor-side MinHash LSH: compute signatures and link near-duplicates within a tile."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vegloom.llm.batches import Columns, to_list_array
from vegloom.llm.pieces import combine_hashes, split_words, utf8_bytes, windows

SKETCH_SCHEMA = "n_shingles long, set_hash long, signature binary, buckets array<long>"
SHINGLES_SCHEMA = "shingle long, n_shingles long"


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are linked if their sets of ``shingle_words``-word shingles, after ASCII
    lowercasing, have a Jaccard similarity of at least ``min_percent``. The number of bands is
    chosen so that a pair at the threshold shares no band with probability at most ``miss_rate``.
    Increasing ``band_rows`` yields fewer false positive candidates but requires more bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be positive")
        if not (0 < self.min_percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "min_percent must be from 1 to 100, and miss_rate between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def min_agreement(self) -> int:
        """The number of matching signature values required for an exact comparison.

        This is 5.5 standard deviations below the expected count at the similarity threshold.
        """
        n_hashes = self.bands * self.band_rows
        threshold = self.min_percent / 100
        return int(
            n_hashes * threshold
            - 5.5 * math.sqrt(n_hashes * threshold * (1 - threshold))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes. A short text yields one shingle."""
        words = split_words(pc.ascii_lower(texts))
        n_words = words.total()
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        hashes = np.insert(words.hashes(), np.repeat(np.cumsum(n_words), padding), 0)
        text_idx = np.repeat(np.arange(len(texts)), n_words + padding)
        starts, shingles = windows(hashes, text_idx, self.shingle_words)
        groups = np.split(
            shingles, np.searchsorted(text_idx[starts], np.arange(1, len(texts)))
        )
        return [_deduplicate_sorted(group) for group in groups]

    def list_shingles(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Return the text index and ``SHINGLES_SCHEMA`` columns for every text's shingle set."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        idx = np.repeat(np.arange(len(sets)), sizes)
        return idx, {
            "shingle": np.concatenate(sets).view(np.int64),
            "n_shingles": sizes[idx],
        }

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. The signature stores one byte per min-hash."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        non_empty = sizes > 0
        keys = np.concatenate(sets) >> 32
        starts = (np.cumsum(sizes) - sizes)[non_empty]
        minima = np.zeros((self.bands * self.band_rows, len(sets)), np.uint64)
        # Multiply-add-shift with random 64-bit coefficients is strongly universal on 32-bit keys.
        coefficients = np.random.PCG64(self.seed).random_raw((len(minima), 2))
        hashed = np.empty_like(keys)
        for min_hash, (multiplier, increment) in zip(minima, coefficients):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            min_hash[non_empty] = np.minimum.reduceat(hashed, starts) >> 32
        rows = minima.reshape(self.band_rows, self.bands, -1)
        buckets = combine_hashes(np.indices(rows[0].shape)[0], *rows).T[non_empty]
        return {
            "n_shingles": sizes,
            "set_hash": np.array([shingles.sum() for shingles in sets], np.uint64).view(
                np.int64
            ),
            "signature": pa.array(
                map(np.ndarray.tobytes, minima.T.astype(np.uint8)), pa.binary()
            ),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), non_empty * self.bands
            ),
        }

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` that connect the labels of near-duplicate rows in a tile.

        Rows have a ``label``, a ``signature`` and a ``text``. Pairs that pass the signature filter
        are verified by exact Jaccard similarity, in descending order of agreement, unless they are
        already in the same component. A cluster of duplicates therefore costs about one comparison
        per member, and there are fewer edges than rows.
        """
        labels = tile["label"].to_numpy()
        min_agreement = self.min_agreement
        signatures = utf8_bytes(tile["signature"].combine_chunks())[0].reshape(
            len(labels), -1
        )
        hash_sets = self.shingle_sets(tile["text"].combine_chunks())
        shingles, shingle_ids = np.unique(
            np.concatenate(hash_sets), return_inverse=True
        )
        sets = np.split(
            shingle_ids, np.cumsum([len(hashes) for hashes in hash_sets])[:-1]
        )
        roots = labels.copy()
        in_row = np.zeros(len(shingles), bool)
        for row in range(1, len(labels)):
            unlinked = np.flatnonzero(roots[:row] != roots[row])
            agreement = (signatures[unlinked] == signatures[row]).sum(axis=1)
            candidates = np.flatnonzero(agreement >= min_agreement)
            in_row[sets[row]] = True
            for other in unlinked[
                candidates[np.argsort(-agreement[candidates])]
            ].tolist():
                if roots[other] == roots[row]:
                    continue
                shared = np.count_nonzero(in_row[sets[other]])
                if 100 * shared >= self.min_percent * (
                    len(sets[row]) + len(sets[other]) - shared
                ):
                    min_root, max_root = sorted((roots[row], roots[other]))
                    roots[roots == max_root] = min_root
            in_row[sets[row]] = False
        return pa.table({"a": labels, "b": roots}).filter(labels != roots)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
