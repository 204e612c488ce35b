"""Cluster near-duplicate documents using MinHash LSH with exact verification.

1. Compute a signature for every text and keep one representative of each distinct shingle set.
2. Bucket documents by LSH band. Only documents that share a bucket have their text read again.
3. Compare each candidate within two tiles of its estimated cluster. This connects most of a
   cluster in linear time, regardless of its size.
4. Prune buckets that still hold many unlinked documents, typically due to shared boilerplate, by
   removing documents with too many unique shingles to reach the similarity threshold.
5. In buckets that still span several components, compare documents outside the largest component
   with all members, tile by tile. This resolves every pair that shares a bucket.

Candidate pairs are never materialized as rows: each tile takes a bounded number of texts and
returns fewer edges than it has texts.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.skew import get_target_parallelism, with_group_totals
from vegloom.distributed.staging import stage
from vegloom.llm.batches import MEGABYTE, map_texts, flat_map_texts
from vegloom.llm.minhash import SHINGLES_SCHEMA, SKETCH_SCHEMA, MinHash
from vegloom.llm.rows import (
    join_group_rows,
    row_key,
    stage_and_coalesce,
    stage_for_join,
    anti_join_on_key,
)
from vegloom.llm.stars import connected_components

# Added to each document's shingle count when sizing blocks, which also bounds the pair count.
_DOCUMENT_OVERHEAD = 500
# Small enough for a batch's shingles to stay in the CPU cache across all hash functions.
_SKETCH_BATCH_BYTES = MEGABYTE // 4

# Sampling settings for skew detection. Undetected buckets are far smaller than one task's share.
_SAMPLE_ONE_IN = 100
_MIN_SAMPLED = 4
_CROWDED_PER_TASK = 10
# Up to this many blocks of unlinked documents, direct comparison is cheaper than counting shingles.
_FEW_BLOCKS = 4


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = 500_000
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document.

    Each connected component is identified by its smallest document id, and that document is kept.
    A text shorter than the shingle size counts as one shingle; a null text or one with no words
    matches nothing. Rows with the same id are treated as one document with the edges of all their
    texts. Rows with a null id have no component and are kept. ``block_shingles`` bounds per-task
    memory and does not affect the result.

    The similarity threshold is inclusive, and very long texts are compared without truncation.
    Duplicate rows are all returned. Other columns are ignored, regardless of their names. Empty
    input returns an empty result.
    """
    sketch = map_texts(
        partial(map, minhash.sketch), SKETCH_SCHEMA, _SKETCH_BATCH_BYTES
    ).alias("sketch")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text"
    )
    sketches = stage(
        texts.select("doc_id", "content", sketch).select(
            "doc_id", "content", "sketch.*"
        )
    )
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = stage(
        valid_sketches.groupBy("set_hash", "n_shingles", "signature", "buckets").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("content", "doc_id").alias("content"),
            F.count("*").alias("n_rows"),
        )
    )
    members = stage_and_coalesce(_get_bucket_members(representatives, block_shingles))
    guesses = stage_for_join(_guess_cluster_ids(members))
    candidates = stage(
        representatives.select("doc_id", "content", "signature")
        .join(guesses, "doc_id", "left_semi")
        .join(texts, ["doc_id", "content"])
        .distinct()
    )

    def find_verified_edges(tiles: DataFrame) -> DataFrame:
        # Use a fixed partition count because tiles are small in bytes but expensive to process.
        return (
            candidates.join(stage_for_join(tiles), "doc_id")
            .repartition(get_target_parallelism(docs.sparkSession), "tile")
            .groupBy("tile")
            .applyInArrow(lambda tile: minhash.link(tile), "a long, b long")
        )

    initial_components = connected_components(
        find_verified_edges(_family_tiles(guesses))
    )
    undecided = _prune_skewed_buckets(
        _find_unresolved_members(members, initial_components), candidates, minhash
    )
    remaining_edges = find_verified_edges(_remaining_tiles(undecided))
    roots = connected_components(
        remaining_edges.union(initial_components).union(
            _build_exact_duplicate_edges(valid_sketches, representatives)
        )
    )
    component_id = F.coalesce("root", "doc_id")
    return sketches.join(
        stage_for_join(roots.toDF("doc_id", "root")), "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns.

    Rows with the same id and text are also deduplicated. Only rows with a non-unique id are
    shuffled for that step.
    """
    id_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    flagged_ids = stage(
        find_near_duplicate_groups(docs, minhash)
        .groupBy(id_key.alias("key"), "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    unique_docs = anti_join_on_key(docs, id_key, flagged_ids)
    duplicate_ids = flagged_ids.where("kept").select("key")
    if duplicate_ids.isEmpty():
        return unique_docs
    keyed_docs = docs.select(
        id_key.alias("key"), row_key().alias("same"), F.struct("*").alias("doc")
    )
    row_number = F.row_number().over(Window.partitionBy("same").orderBy(F.lit(0)))
    duplicates = keyed_docs.join(
        stage_for_join(duplicate_ids), "key", "left_semi"
    ).withColumn("place", row_number)
    return unique_docs.union(duplicates.where("place = 1").select("doc.*"))


def _build_exact_duplicate_edges(
    sketches: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return edges from documents with identical shingle sets to their representative."""
    set_key = F.struct("set_hash", F.xxhash64("signature").alias("minima")).alias("set")
    duplicate_sets = representatives.where("n_rows > 1").select(
        set_key, F.col("doc_id").alias("first"), "n_rows"
    )
    duplicates = join_group_rows(
        sketches.select(set_key, "doc_id"), duplicate_sets, "set", "doc_id"
    )
    return duplicates.select("doc_id", "first")


def _get_bucket_members(sketches: DataFrame, block_shingles: int) -> DataFrame:
    """Return ``(doc_id, load, bucket, n_rows, first)`` for buckets with multiple documents.

    Buckets are grouped in a single shuffle. The most skewed are first detected from a sample and
    salted. Their ``n_rows`` and ``first`` are estimated from that sample, which is safe because
    these only guide the initial cluster assignment. ``load`` is the fraction of a block that a
    document occupies.
    """
    n_tasks = get_target_parallelism(sketches.sparkSession)
    id_hash = F.xxhash64("doc_id")
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    skewed_buckets = (
        entries.where(id_hash % _SAMPLE_ONE_IN == 0)
        .groupBy("bucket")
        .agg(F.count("*").alias("n_sampled"), F.min("doc_id").alias("first"))
        .where(F.col("n_sampled") >= _MIN_SAMPLED)
        .orderBy(F.desc("n_sampled"), "bucket")
        .limit(_CROWDED_PER_TASK * n_tasks)
    )
    salt = F.when(F.isnotnull("n_sampled"), F.pmod(id_hash, F.lit(n_tasks)))
    bucket_window = Window.partitionBy("bucket", "salt")
    n_rows = F.coalesce(
        F.col("n_sampled") * _SAMPLE_ONE_IN, F.count("*").over(bucket_window)
    )
    return (
        entries.join(F.broadcast(skewed_buckets), "bucket", "left")
        .withColumn("salt", salt)
        .select(
            "doc_id",
            ((F.col("n_shingles") + _DOCUMENT_OVERHEAD) / block_shingles).alias("load"),
            "bucket",
            n_rows.alias("n_rows"),
            F.coalesce("first", F.min("doc_id").over(bucket_window)).alias("first"),
        )
        .where("n_rows > 1")
    )


def _guess_cluster_ids(members: DataFrame) -> DataFrame:
    """Return two candidate cluster ids per document.

    They are the smallest id across all its buckets and the smallest id in its largest bucket.
    """
    return members.groupBy("doc_id").agg(
        F.array(F.min("first"), F.max_by("first", "n_rows")).alias("guesses"),
        F.max("load").alias("load"),
    )


def _family_tiles(guesses: DataFrame) -> DataFrame:
    """Return ``(tile, doc_id, label)``, assigning each document one block per candidate cluster.

    The two assignments are hashed independently, so the blocks of a large cluster overlap and
    their components merge.
    """
    cluster_id = F.posexplode("guesses").alias("turn", "family")
    assignments = stage_and_coalesce(guesses.select("doc_id", "load", cluster_id))
    with_totals = with_group_totals(
        assignments, ["family"], "doc_id", {"blocks": (F.sum, F.col("load") / 2)}
    )
    tile = F.struct("family", _assign_block(F.ceil("blocks"), "turn").alias("block"))
    return with_totals.select(
        tile.alias("tile"), "doc_id", F.col("doc_id").alias("label")
    ).distinct()


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(doc_id, load, label, home)`` for members of buckets that span several components.

    ``home`` is the bucket's largest component. Buckets with the same ``home`` are merged, so a
    document is shuffled once rather than once per band.
    """
    labelled = members.join(components.toDF("doc_id", "root"), "doc_id", "left").select(
        "bucket", "doc_id", "load", F.coalesce("root", "doc_id").alias("label")
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n_rows"),
            F.max(F.struct("count", "label")).alias("largest"),
        )
        .where("largest.count < n_rows")
        .select("bucket", "n_rows", F.col("largest.label").alias("home"))
    )
    return stage_and_coalesce(
        join_group_rows(labelled, unresolved_buckets, "bucket", "doc_id")
        .drop("bucket", "n_rows")
        .distinct()
    )


def _prune_skewed_buckets(
    undecided: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop documents that cannot form a new edge from skewed ``home`` groups.

    A group is skewed if many of its documents are outside its largest component. A new edge
    requires at least ``min_percent`` of a text's shingles to occur in another component. This is
    counted on the full shingle sets, in linear time, so pruning causes no false negatives.
    """
    outside_load = F.sum(F.when(F.col("label") != F.col("home"), F.col("load"))).alias(
        "blocks"
    )
    skewed_groups = (
        undecided.groupBy("home").agg(outside_load).where(F.col("blocks") > _FEW_BLOCKS)
    )
    if skewed_groups.isEmpty():
        return undecided
    skewed_keys = stage_for_join(skewed_groups.select("home"))
    skewed_members = undecided.join(skewed_keys, "home", "left_semi")
    labelled = texts.join(
        stage_for_join(skewed_members.select("doc_id", "label").distinct()), "doc_id"
    )
    doc_key = F.struct("doc_id", "content", "label").alias("owner")
    shingles = flat_map_texts(labelled, doc_key, minhash.list_shingles, SHINGLES_SCHEMA)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("n_rows"),
            (F.min("owner.label") < F.max("owner.label")).alias("is_shared"),
        )
        .where("is_shared")
    )
    candidate_ids = stage_for_join(
        join_group_rows(shingles, shared_shingles, "shingle", "owner")
        .groupBy("owner", "n_shingles")
        .count()
        .where(100 * F.col("count") >= minhash.min_percent * F.col("n_shingles"))
        .select("owner.doc_id")
    )
    other_members = undecided.join(skewed_keys, "home", "left_anti")
    return stage_and_coalesce(
        other_members.unionByName(
            skewed_members.join(candidate_ids, "doc_id", "left_semi")
        )
    )


def _remaining_tiles(undecided: DataFrame) -> DataFrame:
    """Return ``(tile, doc_id, label)``, covering all cross-component pairs in each ``home`` group.

    Documents outside the largest component fill the first blocks, and those inside it fill the
    rest (always at least one block). Every pair of blocks forms a tile, unless both blocks belong
    to the largest component.
    """
    in_largest = F.col("label") == F.col("home")
    load_aggs = {
        "outside": (F.sum, F.when(~in_largest, F.col("load"))),
        "inside": (F.sum, F.when(in_largest, F.col("load"))),
    }
    outside_blocks = F.ceil("outside")
    inside_blocks = F.coalesce(F.ceil("inside"), F.lit(1))
    block = F.when(in_largest, outside_blocks + _assign_block(inside_blocks)).otherwise(
        _assign_block(outside_blocks)
    )
    n_partners = F.when(in_largest, outside_blocks).otherwise(
        outside_blocks + inside_blocks
    )
    tile = F.struct("home", F.sort_array(F.array("block", "partner")).alias("blocks"))
    return (
        with_group_totals(
            undecided, ["home"], "doc_id", load_aggs, having=outside_blocks > 0
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where("partner != block")
        .select(tile.alias("tile"), "doc_id", "label")
    )


def _assign_block(blocks: Column, *seed_cols: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "doc_id", *seed_cols), blocks)
