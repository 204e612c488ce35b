"""Split texts at byte-level pre-token boundaries so each distinct chunk is tokenized once."""

import os
import string
from collections.abc import Callable, Sequence
from itertools import count, repeat

import numpy as np
import pyarrow as pa

from vegloom.llm.batches import MEGABYTE
from vegloom.llm.pieces import Pieces, byte_mask, utf8_bytes

# Pre-tokenization regex for byte-level vocabularies. Tokens never cross pre-token boundaries.
PRE_TOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

BATCH_BYTES = 2 * MEGABYTE

_LETTER_MASK = byte_mask(string.ascii_letters.encode())
_PUNCTUATION_MASK = byte_mask(b".,;:!?)#$%&*")
_BYTES_PER_ENTRY = 140


def get_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def split_chunks(texts: pa.Array) -> Pieces:
    """Split texts at the most common context-independent ``PRE_TOKENIZER_PATTERN`` boundaries.

    These are before a space or line feed that follows a visible character, between such a line feed
    and a letter, and before punctuation that follows a letter. Each chunk therefore contains one or
    more whole pre-tokens, usually one.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    # These UTF-8 lead bytes encode U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    before_punctuation = np.flatnonzero(_PUNCTUATION_MASK[data[1:]])
    is_boundary[before_punctuation + 1] = _LETTER_MASK[data[before_punctuation]]
    line_feeds = np.flatnonzero(is_boundary[:-2] & (data[:-1] == 0x0A))
    is_boundary[line_feeds + 1] = _LETTER_MASK[data[line_feeds + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return Pieces(chunks, text_indices, len(texts))


class ChunkCache:
    """Memoize a function per distinct chunk, clearing the cache when it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[Sequence[str]], pa.Array],
        max_bytes: int = 160 * MEGABYTE,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._results = self._compute([])
        self._bytes = 0

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if self._bytes > self._max_bytes:
            self._forget()
        encoded = chunks.dictionary_encode()
        distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, distinct_chunks, repeat(-1)),
            np.int64,
            len(distinct_chunks),
        )
        cache_misses = distinct_chunks[cache_indices < 0]
        cache_indices[cache_indices < 0] = len(self._results) + np.arange(
            len(cache_misses)
        )
        self._places.update(zip(cache_misses, count(len(self._results))))
        self._results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        self._bytes += sum(map(len, cache_misses)) + _BYTES_PER_ENTRY * len(
            cache_misses
        )
        return self._results.take(cache_indices).take(encoded.indices)
