"""Predefined jobs over the ``documents``, ``embeddings``, ``benchmark`` and ``labels`` tables."""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.skew import ensure_min_partitions
from vegloom.distributed.staging import new_scratch_path
from vegloom.llm.chunks import get_vocabulary_path
from vegloom.llm.credentials import DETECTORS, scan_secrets
from vegloom.llm.decontamination import flag_contaminated
from vegloom.llm.identifiers import IDENTIFIERS
from vegloom.llm.minhash import MinHash
from vegloom.llm.mixing import assign_cyclic_weights, plan_mix
from vegloom.llm.near_duplicates import find_near_duplicate_groups
from vegloom.llm.negatives import mine_hard_negatives
from vegloom.llm.neighbours import find_nearest_neighbours
from vegloom.llm.quality_classifier import fit_quality_model
from vegloom.llm.quality_rules import evaluate_documents
from vegloom.llm.sanitisation import sanitise
from vegloom.llm.sharding import assign_shards, write_shards
from vegloom.llm.spelling import group_spellings, extract_words
from vegloom.llm.token_counts import count_tokens, load_ranked_vocabulary
from vegloom.llm.token_files import read_token_files, write_token_files
from vegloom.sources.tables import load_table

MIN_GOOD_SCORE = 0.7


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model with a 50,000-token byte-level vocabulary."""
    vocabulary = load_ranked_vocabulary(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    return count_tokens(_load_documents(spark, data_dir), vocabulary)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items in each document, whether verbatim or with changed parameters."""
    return flag_contaminated(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spans of secrets and related credential parts in each document."""
    strong_kinds = [detector.kind for detector in DETECTORS if detector.strong]
    return _summarise_spans(
        scan_secrets(_load_documents(spark, data_dir)), strong_kinds
    )


def document_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to 64 balanced shards and read them back."""
    sharded_docs = assign_shards(load_table(spark, data_dir, "documents"))
    return write_shards(sharded_docs, folder or new_scratch_path(spark, "shards"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's copy count for a mix with source weights cycling through 1, 2, 3."""
    docs = _load_documents(spark, data_dir)
    sampled_size = (F.col("copies") * F.col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


def token_id_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all token ids as ORC, and read back each document's offset, length and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    docs = load_table(spark, data_dir, "documents")
    write_token_files(docs, folder, get_vocabulary_path("byte_bpe_50k.json"))
    output_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_files(spark, folder).mapInArrow(_with_checksums, output_schema)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with 25% of the labels held out, and score every document."""
    docs = _load_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_quality_model(
        docs, load_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
        F.size("good_lines").alias("n_lines"),
        F.size(F.array_remove("good_lines", True)).alias("n_bad_lines"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their word pairs, keeping the first of each group."""
    return find_near_duplicate_groups(
        _load_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and its source's failure rate."""
    return evaluate_documents(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule_failed",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document: direct identifiers and the terms that reveal them."""
    direct_kinds = [identifier.kind for identifier in IDENTIFIERS]
    docs = load_table(spark, data_dir, "documents")
    return _summarise_spans(sanitise(docs, everywhere=True), direct_kinds)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word in the corpus to a much more frequent spelling at edit distance 1, if any."""
    return group_spellings(extract_words(_load_documents(spark, data_dir)))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine five positives, each with ten hard negatives, for every hundredth embedding."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, "documents"))


def _summarise_spans(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts and a digest of the ``base_kinds`` spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = batch["ids"].flatten().to_numpy().astype("<u4")
        ids_per_doc = np.split(
            token_ids, np.cumsum(batch["ids"].value_lengths().to_numpy())
        )[:-1]
        checksums = pa.array(map(zlib.crc32, ids_per_doc), pa.int64())
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
