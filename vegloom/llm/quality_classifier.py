"""Score document quality as the expected fraction of the text that is in good lines.

Lines are labelled jointly by the conditional random field in ``line_chains``, using
vocabulary-independent surface features. The model is fitted on a bounded sample of labelled
documents. Scoring is a single pass over all texts, with no shuffle.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.llm.batches import Columns, to_list_array, map_texts
from vegloom.llm.line_chains import LineChains, n_parameters
from vegloom.llm.pieces import (
    flag_repeated_ngrams,
    flag_duplicates,
    split_lines,
    split_words,
    utf8_bytes,
)
from vegloom.llm.rows import WORD_PATTERN

# Each class's per-line ratio is a feature: uppercase, digits, punctuation, "!" and "?", symbols.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*<=>@[\\]^_`{|}~",
)
N_FEATURES = len(CHARACTER_CLASSES) + 8


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model, consisting of a few dozen JSON-serialisable parameters."""

    parameters: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, good_lines)``: a quality score in [0, 1] and per-line labels.

        The score depends only on the text, so identical texts score the same regardless of id. Each
        line is weighted by the total length of its words. A text that is null or has no words
        scores 0, and long texts are not truncated. Duplicate rows are all returned, with equal
        scores. Other columns are ignored regardless of name, and empty input gives an empty result.
        """
        score_batches = partial(map, partial(_score_texts, np.array(self.parameters)))
        scored = map_texts(score_batches, "score double, good_lines array<boolean>")
        return docs.select("doc_id", scored.alias("scored")).select(
            "doc_id", "scored.*"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_lines: int = 100_000,
    ridge: float = 0.03,
) -> QualityModel:
    """Fit a quality model on ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

    The training sample is the labelled documents with the lowest id hashes, up to
    ``max_documents`` rows and ``max_lines`` lines. Only their line features are collected to the
    driver. Null ids, null labels and texts without words are ignored, and duplicate labels are
    averaged. With no training data, the model scores 0.5 for every text that contains a word.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    line_features = map_texts(
        partial(map, _featurise_texts), "features array<float>, lengths array<long>"
    )
    examples = stage(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .where(F.col("text").rlike(WORD_PATTERN))
        .select(
            "doc_id",
            F.xxhash64("text").alias("content"),
            "quality",
            line_features.alias("lines"),
        )
    )
    cumulative_window = Window.orderBy(*sort_keys, "content").rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = (
        examples.where(F.size("lines.lengths") <= max_lines)
        .orderBy(*sort_keys, "content")
        .limit(max_documents)
        .withColumn(
            "lines_so_far", F.sum(F.size("lines.lengths")).over(cumulative_window)
        )
        .where(F.col("lines_so_far") <= max_lines)
        .select("quality", "lines.*")
        .toArrow()
    )
    if not sample.num_rows:
        return QualityModel((0.0,) * n_parameters(N_FEATURES))
    chains, targets = augment_with_concatenations(
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, N_FEATURES),
        pc.list_flatten(sample["lengths"]).to_numpy(),
        pc.list_value_length(sample["lengths"]).to_numpy(),
        sample["quality"].to_numpy(),
    )
    return QualityModel(tuple(chains.fit(targets, ridge).tolist()))


def augment_with_concatenations(
    features: np.ndarray, lengths: np.ndarray, n_lines: np.ndarray, labels: np.ndarray
) -> tuple[LineChains, np.ndarray]:
    """Return the documents and labels, followed by the same documents concatenated in pairs.

    Trained only on whole documents, the model would learn that labels never change within one.
    Concatenated pairs, whose target is their fraction of good text, supply label transitions.
    """
    doc_lengths = np.add.reduceat(lengths, np.cumsum(n_lines) - n_lines)
    pair_starts = range(0, len(labels), 2)
    pair_targets = np.add.reduceat(labels * doc_lengths, pair_starts) / np.add.reduceat(
        doc_lengths, pair_starts
    )
    line_counts = np.concatenate([n_lines, np.add.reduceat(n_lines, pair_starts)])
    chains = LineChains(np.tile(features, (2, 1)), np.tile(lengths, 2), line_counts)
    return chains, np.concatenate([labels, pair_targets])


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and length of each line, and the line count of each text."""
    lines = split_lines(texts)
    words = split_words(lines.values)
    hashes, lengths = words.hashes(), words.lengths()
    n_words = np.maximum(words.total(), 1)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        words.owner[1:] == words.owner[:-1]
    )
    ends_sentence = pc.match_substring_regex(
        lines.values, r"""[^.!?][.!?。]["')]?\s*$"""
    )
    features = [
        *np.sqrt(_char_class_ratios(lines.values)),
        np.log(n_words) / 5,
        words.total(lengths <= 3) / n_words,
        words.total(lengths > 20) / n_words,
        words.total(repeats_previous) / n_words,
        words.total(flag_duplicates(hashes, words.owner)) / n_words,
        words.total(flag_repeated_ngrams(hashes, lines.owner[words.owner], 4))
        / n_words,
        flag_duplicates(lines.hashes(), lines.owner),
        ends_sentence.to_numpy(zero_copy_only=False),
    ]
    return (
        np.stack(features, axis=1, dtype=np.float32),
        words.total(lengths),
        lines.total(),
    )


def _char_class_ratios(lines: pa.Array) -> np.ndarray:
    n_classes = len(CHARACTER_CLASSES) + 1
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        class_by_byte[list(characters.encode())] = class_id
    data, offsets = utf8_bytes(lines)
    class_ids = class_by_byte[data]
    positions = np.flatnonzero(class_ids)
    line_idx = np.searchsorted(offsets, positions, side="right") - 1
    counts = np.bincount(
        line_idx * n_classes + class_ids[positions], minlength=len(lines) * n_classes
    )
    return counts.reshape(-1, n_classes).T[1:] / np.maximum(np.diff(offsets), 1)


def _featurise_texts(texts: pa.Array) -> Columns:
    features, lengths, n_lines = extract_line_features(texts)
    return {
        "features": to_list_array(features.ravel(), n_lines * N_FEATURES),
        "lengths": to_list_array(lengths, n_lines),
    }


def _score_texts(model: np.ndarray, texts: pa.Array) -> Columns:
    features, lengths, n_lines = extract_line_features(texts)
    chains = LineChains(features, lengths, n_lines)
    marginals = chains.marginals(model)
    return {
        "score": chains.quality(marginals),
        "good_lines": to_list_array(marginals.good >= 0.5, n_lines),
    }
