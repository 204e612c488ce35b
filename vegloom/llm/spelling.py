"""Clustering of spelling variants with a variable-length gram index (Li et al., 2007).

1. Count substrings over the whole vocabulary. The frequent ones form the gram dictionary.
2. Decompose each word into grams, which are longer where its substrings are common, and index it
   under its rarest grams, using just enough that a single edit cannot affect them all.
3. Group the words by gram, splitting large groups into tiles. Within each task, merge the inverted
   lists of all their grams using each word's bound on affected grams, and verify the candidates.
4. Link each word to its most frequent neighbour and follow the links to their roots.

Only the word count reads the corpus. All other steps operate on the vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import ensure_min_partitions, get_target_parallelism
from vegloom.distributed.staging import stage
from vegloom.llm.arrays import slice_by_weight
from vegloom.llm.batches import MEGABYTE, slice_by_bytes
from vegloom.llm.grams import GramDictionary, Letters, merge_inverted_lists
from vegloom.llm.pieces import Pieces
from vegloom.llm.rows import join_group_rows, stage_for_join

# A run of letters from ASCII and the upper end of Latin-1.
LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sized so that a batch's grams stay in the CPU cache while their inverted lists are merged.
_MAX_CHARS_PER_BATCH = 100_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class GramIndexSettings:
    """Tuning options for the similar-word search. They affect performance, never the result.

    A gram has between ``shortest`` and ``longest`` characters, and is extended while it occurs more
    than ``max_frequency`` times in the vocabulary. For large vocabularies that threshold is raised
    so that at most ``max_grams`` grams exceed it and are broadcast. The words indexed under a gram
    are split into blocks of about ``block_letters`` characters, and a task holds two at a time.
    """

    shortest: int = 2
    longest: int = 6
    max_frequency: int = 200
    max_grams: int = 2**20
    block_letters: int = 400_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest:
            raise ValueError(
                "Gram lengths must be positive, and shortest at most longest"
            )


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD_PATTERN) -> DataFrame:
    """Return ``(doc_id, word)`` for every match in each full text, with A-Z lowercased.

    Null and empty texts produce no words. Duplicate rows are not deduplicated.
    """
    matches = F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    word = F.col("word")
    # translate() is slow, so apply it only to the few words with an uppercase letter.
    lowercased = F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return docs.select("doc_id", matches).withColumn("word", lowercased)


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    settings: GramIndexSettings = GramIndexSettings(),
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` per distinct ``word`` in ``occurrences``.

    Words must have at least ``min_length`` code points and a count ``n`` of at least ``min_count``.
    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A
    word's ``form`` is its most frequent neighbour if that is at least ``dominance`` times as
    frequent as the word, and null otherwise. Its ``root`` is the end of the chain of forms.

    Ties are broken by code-point order. Null and empty words are ignored, long words are compared
    in full, and duplicate rows are all counted. Other columns are ignored regardless of name, and
    empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must exceed 1, or forms could lead round in a circle"
        )
    word_counts = (
        occurrences.select("word")
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where((F.length("word") >= max(min_length, 1)) & (F.col("n") >= min_count))
    )
    vocabulary = stage(word_counts)
    symmetric_pairs = F.array(
        F.struct(
            "word",
            F.struct((-F.col("other_n")).alias("minus_n"), "other").alias("near"),
        ),
        F.struct(
            F.col("other").alias("word"),
            F.struct(
                (-F.col("n")).alias("minus_n"), F.col("word").alias("other")
            ).alias("near"),
        ),
    )
    best_neighbours = (
        find_similar_word_pairs(vocabulary, settings)
        .select(F.inline(symmetric_pairs))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    )
    form_n = -F.col("near.minus_n")
    is_dominant = form_n >= dominance * F.col("n")
    word_forms = stage(
        vocabulary.join(best_neighbours, "word", "left").select(
            "word",
            F.when(is_dominant, F.col("near.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominant, form_n).alias("form_n"),
        )
    )
    # Words are one edit from their form, so the alphabet size bounds the skew on this join key.
    return word_forms.join(_resolve_root_forms(word_forms), "form", "left").select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, settings: GramIndexSettings = GramIndexSettings()
) -> DataFrame:
    """Return ``(word, n, other, other_n)`` once for each pair of words at edit distance 1.

    ``vocabulary`` must be a staged DataFrame of distinct, non-empty words with their counts ``n``.
    """
    words = ensure_min_partitions(vocabulary.select("word", F.col("n").cast("long")))
    dictionary = words.sparkSession.sparkContext.broadcast(
        build_gram_dictionary(words, settings)
    )
    postings = words.mapInArrow(
        lambda batches: _build_postings(batches, dictionary.value),
        "word string, n long, gram long",
    )
    return _build_tiles(stage(postings), settings).mapInArrow(
        lambda batches: _find_pairs_in_tiles(batches, dictionary.value),
        "word string, n long, other string, other_n long",
    )


def build_gram_dictionary(
    vocabulary: DataFrame, settings: GramIndexSettings = GramIndexSettings()
) -> GramDictionary:
    """Count the substrings of all words and prune those too rare to extend into longer grams."""

    def count_substrings(batches: Batches) -> Batches:
        for batch in _limit_batch_size(batches):
            for _, hashes in Letters.of(batch["word"], settings.longest).substrings(
                settings.shortest
            ):
                yield pa.record_batch(list(np.unique_counts(hashes)), ["gram", "n"])

    n_positions = (
        vocabulary.agg(F.sum(F.length("word") + settings.longest)).first()[0] or 0
    )
    n_substrings = n_positions * (settings.longest - settings.shortest + 1)
    frequent_grams = (
        vocabulary.select("word")
        .mapInArrow(count_substrings, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .where(
            F.col("n") > max(settings.max_frequency, n_substrings // settings.max_grams)
        )
        .toArrow()
    )
    counts = pd.Series(
        frequent_grams["n"].to_numpy(), frequent_grams["gram"].to_numpy()
    )
    return GramDictionary(settings.shortest, settings.longest, counts)


def _limit_batch_size(batches: Batches) -> Batches:
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["word"], MEGABYTE)
    )


def _build_postings(batches: Batches, dictionary: GramDictionary) -> Batches:
    for batch in _limit_batch_size(batches):
        grams = dictionary.decompose(batch["word"])
        rarest = grams.rarest(grams.rank)
        yield batch.take(grams.word[rarest]).append_column(
            "gram", pa.array(grams.hashes[rarest])
        )


def _build_tiles(postings: DataFrame, settings: GramIndexSettings) -> DataFrame:
    """Return ``(gram, is_across, load, members)`` per block and block pair of a gram's words."""
    total_chars = F.sum(F.length("word") + settings.longest)
    block_counts = postings.groupBy("gram").agg(
        F.ceil(total_chars / settings.block_letters).alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    return (
        postings.join(stage_for_join(block_counts.where("blocks > 1")), "gram", "left")
        .withColumn("block", F.pmod(F.xxhash64("word"), n_blocks))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        # Set the partition count explicitly because tiles are small in bytes but CPU-intensive.
        .repartition(
            get_target_parallelism(postings.sparkSession), "gram", "low", "high"
        )
        .groupBy("gram", "low", "high")
        .agg(
            total_chars.alias("load"),
            F.collect_list(F.struct("word", "n", "block")).alias("members"),
        )
        .where(F.size("members") > 1)
        .select(
            "gram", (F.col("low") < F.col("high")).alias("is_across"), "load", "members"
        )
    )


def _find_pairs_in_tiles(batches: Batches, dictionary: GramDictionary) -> Batches:
    for batch in batches:
        for rows in slice_by_weight(batch["load"].to_numpy(), _MAX_CHARS_PER_BATCH):
            tiles = batch[rows]
            members = Pieces.of(batch["members"][rows])
            words, counts, blocks = members.values.flatten()
            grams = dictionary.decompose(words)
            block_ids = blocks.to_numpy()
            tile_grams = tiles["gram"].to_numpy()[members.owner]
            is_cross_block = tiles["is_across"].to_numpy(zero_copy_only=False)[
                members.owner
            ]
            for shorter, longer in merge_inverted_lists(
                grams, members.owner, tile_grams
            ):
                in_tile = (block_ids[shorter] != block_ids[longer]) == is_cross_block[
                    shorter
                ]
                is_match = in_tile & grams.letters.one_edit_apart(shorter, longer)
                pair_indices = (shorter[is_match], longer[is_match])
                columns = [
                    column.take(indices)
                    for indices in pair_indices
                    for column in (words, counts)
                ]
                yield pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _resolve_root_forms(word_forms: DataFrame) -> DataFrame:
    """Return ``(form, root)`` for each form that has a form of its own, using pointer jumping.

    Counts grow geometrically along a chain, so chains are short, and each iteration halves them.
    """
    pointers = word_forms.where("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    links = stage(
        pointers.join(word_forms.select("form").distinct(), "form", "left_semi")
    )
    while True:
        root_counts = links.groupBy("root").agg(F.count("*").alias("n_rows"))
        next_hops = stage(root_counts.join(links.toDF("root", "next"), "root", "left"))
        if next_hops.where("next IS NOT NULL").isEmpty():
            return links
        joined = join_group_rows(links, next_hops, "root", "form")
        links = stage(joined.select("form", F.coalesce("next", "root").alias("root")))
