"""Test quality rules against reference counts, and the line model against brute force and labels."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    make_doc_rows,
    generate_text,
    split_words,
)
from tests.support import make_df
from vegloom.llm import queries
from vegloom.llm.line_chains import LineChains, n_parameters
from vegloom.llm.quality_classifier import fit_quality_model
from vegloom.llm.quality_rules import (
    estimate_beta_prior,
    drop_low_quality,
    evaluate_documents,
)

_BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
_LABELS_SCHEMA = "doc_id long, quality int"


def _counted(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def _generate_corrupted_text(seed):
    """Generate synthetic low-quality text with symbols inserted between words."""
    return generate_text(seed, 80).replace(" ", ["### ", " | ", "!! "][seed % 3])


def test_quality_metrics_match_reference_implementation(spark, small_dir):
    sample_texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    threshold_texts = [
        f"a b c d e {generate_text(1, n_filler)} a b c d e" for n_filler in (39, 40)
    ]
    edge_cases = [
        generate_text(1, 9),
        generate_text(1, 10),
        "x " * 6,
        "a\n \n \na\na \n\na\r\n<b>#",
        *threshold_texts,
    ]
    rows = [*make_doc_rows([*edge_cases, *sample_texts]), *EDGE_CASE_ROWS]
    expected = [(doc_id, *_counted(text or "")) for doc_id, text, _ in rows]
    assert to_sorted_tuples(
        evaluate_documents(documents(spark, rows)).select(_BASE_COLUMNS)
    ) == to_sorted_tuples(expected)


def test_rejects_large_low_quality_host_but_not_small_sample_host(spark, as_if_large):
    hosts = {f"ordinary{n}": (18, 2) for n in range(12)}
    hosts |= {"hot": (270, 30), "farm": (8, 52), "unlucky": (1, 2), None: (2, 30)}
    cases = [
        (host, n < n_good)
        for host, (n_good, n_bad) in hosts.items()
        for n in range(n_good + n_bad)
    ]
    rows = [
        (i, generate_text(i) if is_good else _generate_corrupted_text(3 * i), host)
        for i, (host, is_good) in enumerate(cases)
    ]
    docs = documents(spark, rows)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    expected = {host: n_good for host, (n_good, _) in hosts.items() if host != "farm"}
    assert dict(filtered_df.groupBy("source").count().collect()) == expected


def test_host_failure_rates_and_verdicts_match_beta_posterior(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 80)
    failures = rng.binomial(sizes, rng.beta(1, 2, len(sizes)))
    mean = np.mean(failures / sizes)
    mean_inverse_size = np.mean(1 / sizes)
    correlation = (
        np.var(failures / sizes) / (mean * (1 - mean)) - mean_inverse_size
    ) / (1 - mean_inverse_size)
    alpha = mean * (1 / correlation - 1) + failures
    beta = (1 - mean) * (1 / correlation - 1) + sizes - failures
    rates = alpha / (alpha + beta)
    stddevs = np.sqrt(alpha * beta / (alpha + beta + 1)) / (alpha + beta)
    rejected = (rates > 0.5) & (rates > mean + 2 * stddevs)

    cases = [
        (host, n >= failures[host])
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    rows = [
        (i, generate_text(i, 12 if is_good else 3), str(host))
        for i, (host, is_good) in enumerate(cases)
    ]
    actual = evaluate_documents(documents(spark, rows)).orderBy("doc_id").collect()
    assert [row.host_failure_rate for row in actual] == pytest.approx(
        [rates[h] for h, _ in cases]
    )
    assert [row.kept for row in actual] == [
        is_good and not rejected[host] for host, is_good in cases
    ]
    assert 0 < rejected.sum() < (rates > 0.5).sum()


def test_estimate_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts_df = make_df(
        spark, "n_rows long, n_failed long", zip(sizes.tolist(), failures.tolist())
    )
    assert estimate_beta_prior(hosts_df) == pytest.approx((0.2, 10), rel=0.1)


def _generate_random_chains():
    rng = np.random.default_rng(0)
    n_lines = np.array([3, 1, 6, 2])
    features = rng.normal(size=(12, 2))
    lengths = rng.integers(1, 50, 12)
    return features, lengths, n_lines, rng.normal(size=n_parameters(2))


def test_marginals_match_brute_force_enumeration():
    features, lengths, n_lines, params = _generate_random_chains()
    (
        line_weights,
        prev_weights,
        next_weights,
        (bias, first_bias, last_bias, coupling),
    ) = np.split(params, [2, 4, 6])
    expected = []
    for lines in np.split(features, np.cumsum(n_lines)[:-1]):
        scores = lines @ line_weights + bias
        scores += [first_bias, *((lines[:-1] - lines[1:]) @ prev_weights)]
        scores += [*((lines[1:] - lines[:-1]) @ next_weights), last_bias]
        labels = np.array(list(itertools.product([0, 1], repeat=len(lines))))
        potentials = np.exp(
            labels @ scores + coupling * (np.diff(labels) == 0).sum(axis=1)
        )
        expected.extend(potentials @ labels / potentials.sum())
    chains = LineChains(features, lengths, n_lines)
    marginals = chains.marginals(params)
    np.testing.assert_allclose(marginals.good, expected, atol=1e-12)
    assert chains.quality(marginals)[0] == pytest.approx(
        np.average(expected[:3], None, lengths[:3])
    )


def test_quality_gradients_match_finite_differences():
    *chain_args, params = _generate_random_chains()
    chains = LineChains(*chain_args)
    for gradients, step in zip(
        chains.quality_slopes(params).T, 1e-6 * np.eye(len(params))
    ):
        quality_plus, quality_minus = (
            chains.quality(chains.marginals(params + s)) for s in (step, -step)
        )
        np.testing.assert_allclose(
            gradients, (quality_plus - quality_minus) / 2e-6, atol=1e-7
        )


def test_model_learns_line_labels_from_document_labels(spark):
    texts = [
        generate_text(n, 30 + n) if n % 4 else _generate_corrupted_text(n)
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 > 0)) for n in range(200)),
        (1, 1),
        (2, None),
        (None, 0),
        (-1, 1),
    ]
    docs = documents(spark, [*make_doc_rows(texts), *EDGE_CASE_ROWS])
    model = fit_quality_model(
        docs, make_df(spark, _LABELS_SCHEMA, labels), max_documents=150
    )
    mixed_quality_df = documents(
        spark,
        make_doc_rows([f"{generate_text(900, 80)}\n{_generate_corrupted_text(901)}"]),
    )
    ((_, score, good_lines),) = model.score(mixed_quality_df).collect()
    assert good_lines == [True] * 3 + [False] * 3 and 0.3 < score < 0.6

    scores = model.score(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [row.doc_id for row in scores] == [row[0] for row in EDGE_CASE_ROWS]
    assert [row.score for row in scores[:3]] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in scores)


def test_score_defaults_to_half_without_labels(spark):
    docs = documents(spark, make_doc_rows([generate_text(1)]))
    model = fit_quality_model(docs, make_df(spark, _LABELS_SCHEMA, []))
    assert model.score(docs).first().score == pytest.approx(0.5)


def test_held_out_labels_are_predicted_without_leaking_into_training(
    spark, medium_dir, tmp_path
):
    table = pq.read_table(f"{medium_dir}/labels.parquet", columns=["doc_id", "quality"])
    labels = dict(zip(*table.to_pydict().values()))
    held_out = {i: q for i, q in labels.items() if zlib.crc32(str(i).encode()) % 4 == 2}
    flipped_labels = labels | {
        doc_id: 1 - quality for doc_id, quality in held_out.items()
    }
    make_df(spark, _LABELS_SCHEMA, flipped_labels.items()).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    scores = queries.quality_scores(spark, medium_dir).collect()
    assert to_sorted_tuples(
        queries.quality_scores(spark, str(tmp_path))
    ) == to_sorted_tuples(scores)
    for label in (0, 1):
        held_out_rows = [row for row in scores if held_out.get(row.doc_id) == label]
        assert all(row.held_out for row in held_out_rows)
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9
