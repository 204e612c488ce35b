"""Rule-based quality filtering at the document and host level.

If most of a host's documents fail a rule, its remaining documents are likely to be poor too. Raw
failure rates would reject small hosts for one or two bad pages, so each rate is shrunk towards a
beta prior fitted to the rates of all hosts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.llm.batches import Columns, map_texts
from vegloom.llm.pieces import (
    byte_mask,
    flag_repeated_ngrams,
    flag_duplicates,
    split_lines,
    split_words,
    utf8_bytes,
)
from vegloom.llm.rows import (
    join_group_rows,
    row_key,
    stage_and_coalesce,
    anti_join_on_key,
)

REPEAT_WINDOW = 5
# Lower and upper bounds on the prior's strength, as an equivalent number of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1e6)

_SYMBOL_MASK = byte_mask(b"#*$%&|<>")
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document metrics (in words or percent) and a host's smoothed failure rate."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 20
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def evaluate_documents(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics for every document and evaluate the rules against them.

    ``host`` is a column name or an expression, such as the host part of a URL. In addition to
    ``doc_id``, ``host`` and ``key``, the result contains:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier one) and ``n_repeat_words`` (words covered by a repeated 5-gram);
    - ``base_failed``: the text is too short or too repetitive, which includes null and empty texts;
    - ``rule_failed``: ``base_failed``, or too many symbols or duplicate lines;
    - ``host_failure_rate`` and ``host_rejected``, from ``evaluate_hosts``;
    - ``kept``: the document passes every rule and its host is not rejected.

    Every row is evaluated and counts towards its host, including duplicates and rows with a null
    id. A metric equal to its threshold passes, and long texts are not truncated. Other columns are
    ignored regardless of name, and empty input gives an empty result.
    """
    metrics = map_texts(
        partial(map, _compute_text_metrics), f"{_METRICS_SCHEMA}, n_lines long"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    rule_failed = (
        base_failed
        | (100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words)
        | (100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"))
    )
    doc_metrics = stage(
        docs.select(_document_key(host), metrics.alias("measures"))
        .select("key.doc_id", "key.host", "key", "measures.*")
        .withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
        .drop("n_lines")
    )
    with_host_stats = join_group_rows(
        doc_metrics, evaluate_hosts(doc_metrics, rules), "host", "key"
    )
    is_kept = ~(F.col("rule_failed") | F.col("host_rejected"))
    return with_host_stats.drop("n_rows", "n_failed").withColumn("kept", is_kept)


def drop_low_quality(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, with all their original columns."""
    return anti_join_on_key(
        docs,
        _document_key(host),
        evaluate_documents(docs, host, rules).where(~F.col("kept")),
    )


def evaluate_hosts(
    doc_metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``(host, rule_failed)`` rows into per-host failure statistics.

    Returns ``(host, n_rows, n_failed, host_failure_rate, host_rejected)``. A host is rejected if
    its smoothed failure rate exceeds the threshold and is more than two posterior standard
    deviations above the prior mean, so a uniformly poor corpus still keeps its good documents. The
    null host groups unrelated documents and is never rejected.
    """
    host_counts = stage_and_coalesce(
        doc_metrics.groupBy("host").agg(
            F.count("*").alias("n_rows"), F.count_if("rule_failed").alias("n_failed")
        )
    )
    has_host = F.col("host").isNotNull()
    prior_mean, prior_strength = estimate_beta_prior(host_counts.where(has_host))
    posterior_strength = F.col("n_rows") + prior_strength
    rate = (F.col("n_failed") + prior_mean * prior_strength) / posterior_strength
    stddev = F.sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_rejected = (
        has_host
        & (rate > rules.max_host_failure_rate)
        & (rate - 2 * stddev > prior_mean)
    )
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def estimate_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the beta prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally, so a very large one cannot dominate the prior. Sampling variance is
    subtracted; if no variance remains, the hosts do not differ and the maximum strength is used.
    """
    rate = F.col("n_failed") / F.col("n_rows")
    mean, variance, mean_inverse_count = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_rows"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if mean is None:
        return 0.0, max_strength
    excess_variance = variance - mean_inverse_count * mean * (1 - mean)
    if excess_variance <= 0 or mean_inverse_count == 1:
        return mean, max_strength
    strength = (1 - mean_inverse_count) * mean * (1 - mean) / excess_variance - 1
    return mean, min(max(strength, min_strength), max_strength)


def _document_key(host: str | Column) -> Column:
    return row_key((F.col(host) if isinstance(host, str) else host).alias("host"))


def _compute_text_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    lines = split_lines(texts)
    lines = lines.where(
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    )
    data, offsets = utf8_bytes(texts)
    return {
        "n_words": words.total(),
        "word_chars": words.total(words.lengths()),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOL_MASK[data]), offsets)
        ),
        "n_dup_lines": lines.total(flag_duplicates(lines.hashes(), lines.owner)),
        "n_repeat_words": words.total(
            flag_repeated_ngrams(words.hashes(), words.owner, REPEAT_WINDOW)
        ),
        "n_lines": lines.total(),
    }
