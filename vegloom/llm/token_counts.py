"""Token counting under a unigram model, with Viterbi scores memoised in a prefix trie.

The best segmentation of a pre-token's first *n* bytes does not depend on the bytes that follow.
Each task therefore stores its distinct pre-tokens in a trie, scores each node once on creation, and
reads a pre-token's count from its final node. No shuffle is needed.
"""

import base64
import math
from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from vegloom.llm.batches import Columns, map_texts
from vegloom.llm.chunks import (
    BATCH_BYTES,
    PRE_TOKENIZER_PATTERN,
    ChunkCache,
    split_chunks,
)

# A path score packs the cost in millionths of a nat (high bits) and the token count (low bits) into
# one integer. Sums are exact, and ties between equally likely segmentations go to fewer tokens.
_COST_SCALE = 10**6
_COUNT_RANGE = 2**32
_NO_PIECE = 0
# Longer prefixes are rarely shared, so they are scored without being cached.
MAX_DEPTH = 256


def load_ranked_vocabulary(path: str) -> dict[bytes, float]:
    """Load each piece's log-probability from a file of ``<base64 piece> <rank>`` lines.

    Ranks follow frequency, so probabilities are estimated with Zipf's law. Ranks are offset by 256
    for the single bytes, which come first in such a file regardless of their frequency.
    """
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, lines)
        }
    total = math.fsum(1 / (rank + 256) for rank in ranks.values())
    return {piece: -math.log((rank + 256) * total) for piece, rank in ranks.items()}


def count_tokens(
    docs: DataFrame, vocabulary: Mapping[bytes, float], max_trie_nodes: int = 600_000
) -> DataFrame:
    """Return ``(doc_id, n_tokens)``: the token count of each text's most likely segmentation.

    ``vocabulary`` maps UTF-8 pieces to log-probabilities. An out-of-vocabulary byte counts as one
    low-probability token, and ties go to the segmentation with fewer tokens. Null and empty texts
    have no tokens. Rows are counted independently of their ids, including duplicate rows. The trie
    is reset when it reaches ``max_trie_nodes``, which bounds memory without affecting the counts.
    Long texts are not truncated. Other columns are ignored regardless of name, and empty input
    gives empty output.
    """
    suffix_scores = docs.sparkSession.sparkContext.broadcast(
        build_suffix_scores(vocabulary)
    )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        trie = PrefixTrie(suffix_scores.value, max_trie_nodes)
        pre_tokenize = regex.compile(PRE_TOKENIZER_PATTERN).findall

        def count_chunk_tokens(chunks: Sequence[str]) -> pa.Array:
            counts = (
                sum(map(trie.insert, map(str.encode, pre_tokenize(chunk))))
                for chunk in chunks
            )
            return pa.array(counts, pa.int64())

        cache = ChunkCache(count_chunk_tokens)
        for chunks in map(split_chunks, batches):
            yield {"n_tokens": chunks.total(cache(chunks.values).to_numpy())}

    token_counts = map_texts(process_batches, "n_tokens long", BATCH_BYTES)
    return docs.select("doc_id", token_counts["n_tokens"].alias("n_tokens"))


def build_suffix_scores(vocabulary: Mapping[bytes, float]) -> dict[bytes, int]:
    """Map every suffix of every piece to its score, or to ``_NO_PIECE`` if it is not a piece."""
    unknown_log_probability = min(vocabulary.values(), default=0.0) - 10
    pieces = {bytes([byte]): unknown_log_probability for byte in range(256)} | dict(
        vocabulary
    )
    suffix_scores = {
        piece[start:]: _NO_PIECE for piece in pieces for start in range(1, len(piece))
    }
    for piece, log_probability in pieces.items():
        suffix_scores[piece] = round(-log_probability * _COST_SCALE) * _COUNT_RANGE + 1
    return suffix_scores


class PrefixTrie:
    """A byte-level trie of pre-tokens. Each node caches the forward score of its prefix."""

    def __init__(self, suffix_scores: Mapping[bytes, int], max_nodes: int):
        self._endings = suffix_scores
        self._longest_piece = max(map(len, suffix_scores))
        self._max_nodes = max_nodes
        self._children: dict[int, int] = {}
        self._scores = [0]

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pre_token: bytes) -> int:
        """Insert a pre-token, scoring only uncached prefixes, and return its token count."""
        if len(self._children) >= self._max_nodes:
            self._children, self._scores = {}, [0]
        children, scores = self._children, self._scores
        node = 0
        forward_scores = deque([0], self._longest_piece)
        for end, byte in enumerate(pre_token[:MAX_DEPTH], start=1):
            node = children.setdefault(node << 8 | byte, len(scores))
            if node == len(scores):
                scores.append(self._extend(pre_token, end, forward_scores))
            forward_scores.append(scores[node])
        for end in range(MAX_DEPTH + 1, len(pre_token) + 1):
            forward_scores.append(self._extend(pre_token, end, forward_scores))
        return forward_scores[-1] % _COUNT_RANGE

    def _extend(self, pre_token: bytes, end: int, forward_scores: deque[int]) -> int:
        """Return the best score for ``pre_token[:end]`` from a shorter prefix plus one piece."""
        start, best_score = end, math.inf
        for prefix_score in reversed(forward_scores):
            start -= 1
            piece_score = self._endings.get(pre_token[start:end])
            if piece_score is None:
                break
            if piece_score != _NO_PIECE and prefix_score + piece_score < best_score:
                best_score = prefix_score + piece_score
        return best_score
