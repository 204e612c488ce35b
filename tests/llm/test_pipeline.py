"""Tests for the end-to-end pipeline, the CLI, and every job on empty input tables."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, generate_text
from tests.support import make_df
from vegloom.llm import queries
from vegloom.llm.__main__ import main
from vegloom.session import session_settings

QUESTION = generate_text(700, 30)


def _write_tables(spark, tables_dir, doc_rows, benchmark_rows):
    documents(spark, doc_rows).write.parquet(f"{tables_dir}/documents.parquet")
    make_df(spark, "item_id long, text string", benchmark_rows).write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    return str(tables_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return _write_tables(spark, tmp_path_factory.mktemp("corpus"), [], [])


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    clean_rows = [
        (n, generate_text(n, 300), ["books", "news", "web"][n % 3]) for n in range(60)
    ]
    bad_rows = [
        (100, generate_text(100).replace(" ", "$$$ "), "web"),
        (101, generate_text(1, 300), "web"),
        (102, generate_text(2, 300).upper().replace("É", "é") + " The end.", "news"),
        (103, f"{generate_text(103)} {QUESTION}", "web"),
    ]
    tables_dir = _write_tables(
        spark, tmp_path, [*clean_rows, *bad_rows, *EDGE_CASE_ROWS], [(1, QUESTION)]
    )
    stage_input_ids = []

    def record_inputs(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == documents(spark, []).columns
            stage_input_ids.append(
                Counter(row.doc_id for row in docs.select("doc_id").collect())
            )
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    corpus_pipeline.main(["--tables", tables_dir, "--out", f"{tables_dir}/out"])
    result = spark.read.parquet(f"{tables_dir}/out")

    raw, filtered, deduplicated, decontaminated, mixed = stage_input_ids
    assert raw - filtered == Counter([100, -1, -2, -3, -4, -5, -7, None])
    assert filtered - deduplicated == Counter([101, 102, -9])
    assert deduplicated - decontaminated == Counter([103])
    assert mixed.keys() < decontaminated.keys() and mixed[-8] == 3
    assert Counter(row.doc_id for row in result.collect()) == mixed
    assert to_sorted_tuples(
        result.select("key", "doc", "slot", "input_shard").distinct()
    ) == [("mine",) * 4]
    assert {row.shard for row in result.collect()} <= set(range(64))


def test_deduplicate_with_bigram_shingles_matches_near_duplicates_job(spark, tmp_path):
    words = generate_text(1, 300).split()
    edited_text = " ".join(
        "edit" if i % 30 == 15 else word for i, word in enumerate(words)
    )
    rows = [
        (1, generate_text(1, 300), "web"),
        (2, edited_text, "web"),
        (3, generate_text(3), "web"),
    ]
    tables_dir = _write_tables(spark, tmp_path, rows, [])
    docs = documents(spark, rows)
    assert to_sorted_tuples(
        corpus_pipeline.deduplicate(spark, docs, tables_dir)
    ) == to_sorted_tuples(docs)
    with session_settings(spark, {corpus_pipeline.SHINGLE_SETTING: "2"}):
        stage_ids_df = corpus_pipeline.deduplicate(spark, docs, tables_dir).select(
            "doc_id"
        )
    job_ids_df = (
        queries.near_duplicates(spark, tables_dir).where("kept").select("doc_id")
    )
    assert (
        to_sorted_tuples(stage_ids_df) == to_sorted_tuples(job_ids_df) == [(1,), (3,)]
    )


@pytest.mark.parametrize("name", ["secret_spans", "document_shards"])
def test_cli_writes_output_and_refuses_to_overwrite(spark, tmp_path, name):
    tables_dir = _write_tables(spark, tmp_path, EDGE_CASE_ROWS, [])
    argv = [name, "--tables", tables_dir, "--out", f"{tables_dir}/out"]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    output_df = spark.read.parquet(f"{tables_dir}/out")
    assert to_sorted_tuples(output_df.select("doc_id")) == to_sorted_tuples(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_cli_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "share 80% of their word pairs" in " ".join(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "job",
    [
        queries.token_counts,
        queries.benchmark_contamination,
        queries.secret_spans,
        queries.document_shards,
        queries.source_mix,
        queries.token_id_files,
        queries.quality_scores,
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.personal_data_spans,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, no_documents, job):
    result = job(spark, no_documents)
    assert result.columns[0] == "doc_id" and result.collect() == []
