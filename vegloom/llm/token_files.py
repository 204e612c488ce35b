"""Read and write token ids as ORC files, sorted by document id.

``<folder>/tokens`` holds one file per shard and one row per document. ORC stores the ids with
integer run-length encoding, in stripes that separate tasks can read. Row indexes and a Bloom filter
on ``doc_id`` let a point lookup skip nearly all of the data. ``<folder>/manifest`` is written last
and records each shard's start offset in the global token stream.
"""

import math
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vegloom.llm.batches import MEGABYTE, to_list_array, slice_by_bytes
from vegloom.llm.chunks import BATCH_BYTES, ChunkCache, split_chunks
from vegloom.llm.pieces import Pieces
from vegloom.llm.rows import range_partition_and_sort, text_or_empty

# Cap the shard count to bound the manifest that readers broadcast. At the cap, shards get larger.
MAX_SHARDS = 2**20

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.compression.zstd.level": "1",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.rows.between.memory.checks": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

# A matching chunk is a single pre-token, so it can be passed directly to the tokenizer's model.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    shard_text_bytes: int = 256 * MEGABYTE,
    stripe_bytes: int = 16 * MEGABYTE,
) -> None:
    """Tokenize each document, append ``end_id``, and write the token ids to a new folder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read only on the driver. A null or empty text
    is stored as just ``end_id``. Null document ids sort first. Rows that share a ``doc_id`` are all
    written, ordered by text hash so that a retried task writes the same file. Rows are not
    deduplicated and long texts are not truncated. Other columns are ignored regardless of their
    names, and empty input produces a folder that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_path).to_str()
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(total_bytes / shard_text_bytes), spark.sparkContext.defaultParallelism
    )
    (
        range_partition_and_sort(
            texts, ["doc_id", F.xxhash64("text")], min(n_shards, MAX_SHARDS)
        )
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(partial(_encode_shard, definition, end_id), _TOKENS_SCHEMA)
        .write.options(**_ORC_OPTIONS)
        .option("orc.stripe.size", stripe_bytes)
        .orc(f"{folder}/tokens")
    )
    manifest = (
        _read_stored_tokens(spark, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    manifest.withColumn("start", shard_start).write.orc(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    shard_starts = spark.read.orc(f"{folder}/manifest").select("shard", "start")
    return (
        _read_stored_tokens(spark, folder)
        .join(F.broadcast(shard_starts), "shard")
        .select(
            "doc_id",
            (F.col("start") + F.col("offset")).alias("start"),
            "n_tokens",
            "ids",
        )
    )


def _read_stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")


def _encode_shard(
    definition: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = make_text_encoder(Tokenizer.from_str(definition.value))
    token_offset = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], BATCH_BYTES):
            ids, lengths = encode(batch["text"][row_slice])
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            lengths = lengths + 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "shard": batch["shard"][row_slice],
                    "offset": token_offset + np.cumsum(lengths) - lengths,
                    "n_tokens": lengths,
                    "ids": to_list_array(ids, lengths),
                }
            )
            token_offset += len(ids)


def make_text_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps texts to their concatenated token ids and per-text token counts.

    A plain byte-level tokenizer encodes each distinct chunk once and the result is cached, which
    gives the same ids several times faster. Other tokenizers encode each text in full.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_word = tokenizer.model.tokenize

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_chunk(chunk: str) -> list[int]:
        if not _PLAIN_WORD_PATTERN.fullmatch(chunk):
            return encode_text(chunk)
        return [
            token.id
            for token in tokenize_word(
                charmap_decode(chunk.encode(), "strict", _BYTE_TO_UNICODE)[0]
            )
        ]

    def encode_strings(
        encode_fn: Callable[[str], list[int]], strings: Sequence[str]
    ) -> pa.Array:
        return pa.array(
            map(encode_fn, strings), pa.list_(pa.int32()), size=len(strings)
        )

    def encode_unchunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = Pieces.of(encode_strings(encode_text, texts.to_pylist()))
        return ids.values.to_numpy(), ids.total()

    def encode_chunked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = split_chunks(texts)
        ids = chunk_cache(chunks.values)
        return ids.flatten().to_numpy(), chunks.total(ids.value_lengths().to_numpy())

    chunk_cache = ChunkCache(partial(encode_strings, encode_chunk))
    return encode_chunked if _supports_chunked_encoding(tokenizer) else encode_unchunked


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    added_chunks = split_chunks(
        pa.array([token.content for token in added_tokens], pa.string())
    )
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(f"{token.content}a") for token in added_tokens
        )
        and len(added_chunks.values) == len(added_tokens)
    )
