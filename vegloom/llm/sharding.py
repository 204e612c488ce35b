"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim
their next free slot in round-robin order. Slot counts differ by at most one between shards, and
adding or removing a shard leaves nearly all other slot assignments unchanged.
"""

import hashlib
import itertools
import json
import math
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.llm.rows import range_partition_and_sort

# Caps the lookup table that is built and broadcast. It depends on the parameters, not the data.
MAX_TABLE_SIZE = 2**21


def build_lookup_table(shards: Iterable[int], size: int) -> list[int]:
    """Return the shard assigned to each slot. With 100 slots per shard, imbalance is within 1%."""
    shards = sorted(set(shards))
    if not 0 < len(shards) <= size <= MAX_TABLE_SIZE:
        raise ValueError(
            f"Need a shard, a slot for each, and at most {MAX_TABLE_SIZE} slots"
        )
    if size < 2 or any(size % factor == 0 for factor in range(2, math.isqrt(size) + 1)):
        raise ValueError(f"The table size must be prime, not {size}")
    permutations = {shard: _slot_permutation(shard, size) for shard in shards}
    shard_by_slot: dict[int, int] = {}
    for shard in itertools.islice(itertools.cycle(shards), size):
        shard_by_slot[
            next(slot for slot in permutations[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(size)]


def _slot_permutation(shard: int, size: int) -> Iterator[int]:
    """Generate all slots from a hashed offset and stride. The prime size prevents repeats."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def assign_shards(
    docs: DataFrame, shards: Iterable[int] = range(64), table_size: int = 65537
) -> DataFrame:
    """Add a ``shard`` column to the documents, keeping all existing columns.

    The shard comes from a hash of the id and one lookup in a broadcast table, with no shuffle and
    no ties. It does not depend on the source or on other rows. Rows with the same id, including
    duplicate rows, get the same shard. Rows with a null id are hashed by their full text, even if
    it is null, empty or very long. An existing ``shard`` column is renamed to ``input_shard``, with
    the prefix repeated until the name is unique. Empty input gives empty output.
    """
    lookup_array = F.from_json(
        F.lit(json.dumps(build_lookup_table(shards, table_size))), "array<int>"
    )
    lookup_df = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(lookup_array).alias("slot", "shard")
    )
    doc_id = F.col("doc_id")
    doc_hash = F.when(doc_id.isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(doc_id.cast("string"))
    )
    existing_names = {name.lower() for name in docs.columns}
    candidate_names = ("input_" * n + "shard" for n in itertools.count(1))
    renamed_df = docs.withColumnRenamed(
        "shard", next(name for name in candidate_names if name not in existing_names)
    )
    slot = F.pmod(doc_hash, F.lit(table_size)).cast("int")
    return renamed_df.join(F.broadcast(lookup_df), slot == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def sort_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Sort rows by shard, then by id hash. Tasks get balanced ranges rather than whole shards."""
    return range_partition_and_sort(sharded_docs, ["shard", F.xxhash64("doc_id")])


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write documents to ``shard=<n>`` Parquet partitions under a new path and read them back."""
    sort_by_shard(sharded_docs).write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
