"""Test token counts against an uncached Viterbi search, and token files against the tokenizer."""

import itertools
import os
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_sorted_tuples,
    documents,
    make_doc_rows,
    make_skewed_docs,
    generate_text,
)
from tests.support import get_query_plan
from vegloom.llm import queries
from vegloom.llm.chunks import (
    PRE_TOKENIZER_PATTERN,
    ChunkCache,
    split_chunks,
    get_vocabulary_path,
)
from vegloom.llm.token_counts import (
    MAX_DEPTH,
    PrefixTrie,
    count_tokens,
    build_suffix_scores,
    load_ranked_vocabulary,
)
from vegloom.llm.token_files import (
    read_token_files,
    make_text_encoder,
    write_token_files,
)

TOKENIZER_PATH = get_vocabulary_path("byte_bpe_50k.json")
VOCABULARY = load_ranked_vocabulary(get_vocabulary_path("byte_bpe_50k.tiktoken"))
_ATOMS = [
    *" \n\t\r\x85\xa0\u2003\x1c.,!#$'s1éíĀЖΣ漢😀\x00",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(st.lists(st.sampled_from(_ATOMS)).map("".join), min_size=1)


def _viterbi_token_count(word: bytes) -> int:
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(0, end - 128), end)
            if word[start:end] in VOCABULARY
        )
        costs = ((start, round(-VOCABULARY[word[start:end]] * 1e6)) for start in starts)
        best.append(
            min((best[start][0] + cost, best[start][1] + 1) for start, cost in costs)
        )
    return best[-1][1]


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=300)
def test_split_chunks_preserves_pre_token_boundaries(texts):
    chunks = split_chunks(pa.array(texts))
    for index, text in enumerate(texts):
        text_chunks = chunks.where(chunks.owner == index).values.to_pylist()
        pre_tokens = [
            pre_token
            for chunk in text_chunks
            for pre_token in regex.findall(PRE_TOKENIZER_PATTERN, chunk)
        ]
        assert pre_tokens == regex.findall(PRE_TOKENIZER_PATTERN, text)


def test_chunk_cache_computes_each_chunk_once_until_full():
    cache_misses = []

    def to_upper(chunks):
        cache_misses.extend(chunks)
        return pa.array([chunk.upper() for chunk in chunks], pa.string())

    cache = ChunkCache(to_upper, max_bytes=500)
    for batch in (["a", "b", "a"], ["b", "c" * 100], ["a"]):
        assert cache(pa.array(batch, pa.large_string())).to_pylist() == [
            c.upper() for c in batch
        ]
    assert cache_misses == ["a", "b", "c" * 100, "a"]


def test_trie_shares_prefixes_and_prefers_highest_score_then_fewest_tokens():
    trie = PrefixTrie(
        build_suffix_scores({b"a": -1, b"b": -1, b"ab": -2, b"abc": -9, b"c": -1}), 100
    )
    assert [trie.insert(word) for word in (b"abc", b"ab", b"abc", b"ab?", b"")] == [
        2,
        1,
        2,
        2,
        0,
    ]
    assert len(trie) == 4


def test_long_pre_token_is_fully_counted_without_exceeding_max_trie_depth():
    trie = PrefixTrie(build_suffix_scores(VOCABULARY), 10**6)
    word = (b"internationalisation" + b"-" * 70 + b"gattaca") * 40
    for length in (MAX_DEPTH - 1, MAX_DEPTH, MAX_DEPTH + 1, len(word)):
        assert trie.insert(word[:length]) == _viterbi_token_count(word[:length])
    assert len(trie) == MAX_DEPTH


def test_token_counts_match_reference_viterbi(spark):
    rows = [*EDGE_CASE_ROWS, *make_doc_rows(generate_text(seed) for seed in range(40))]
    expected = [
        (
            doc_id,
            sum(
                _viterbi_token_count(t.encode())
                for t in regex.findall(PRE_TOKENIZER_PATTERN, text or "")
            ),
        )
        for doc_id, text, _ in rows
    ]
    for max_nodes in (50, 600_000):
        assert to_sorted_tuples(
            count_tokens(documents(spark, rows), VOCABULARY, max_nodes)
        ) == to_sorted_tuples(expected)


def test_token_counts_approximate_bpe_tokenizer(spark, small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    expected_total = sum(
        map(len, Tokenizer.from_file(TOKENIZER_PATH).encode_batch(texts))
    )
    actual_total = sum(
        row.n_tokens for row in queries.token_counts(spark, small_dir).collect()
    )
    assert actual_total == pytest.approx(expected_total, rel=0.06)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_on_full_texts(name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    encode = make_text_encoder(tokenizer)

    @given(EDGE_CASE_TEXTS)
    @settings(deadline=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encode(pa.array(texts))
        assert ids.tolist() == list(itertools.chain(*expected))
        assert lengths.tolist() == list(map(len, expected))

    assert_matches_tokenizer()


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *make_doc_rows(generate_text(seed) for seed in range(40))[::-1],
        *EDGE_CASE_ROWS,
    ]
    write_token_files(
        documents(spark, rows), str(tmp_path), TOKENIZER_PATH, shard_text_bytes=50_000
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    decode = Tokenizer.from_file(TOKENIZER_PATH).decode
    texts = [
        (row.doc_id, decode(row.ids[:-1], skip_special_tokens=False))
        for row in stored_rows
    ]
    assert to_sorted_tuples(texts) == to_sorted_tuples(
        (doc_id, text or "") for doc_id, text, _ in rows
    )
    assert [row.doc_id for row in stored_rows[2:]] == sorted(
        r[0] for r in rows if r[0] is not None
    )
    assert {(row.ids[-1], row.n_tokens - len(row.ids)) for row in stored_rows} == {
        (0, 0)
    }
    end_offsets = itertools.accumulate(row.n_tokens for row in stored_rows)
    assert [row.start for row in stored_rows] == [0, *end_offsets][:-1]


def test_skewed_key_is_distributed_across_token_files(spark, tmp_path):
    write_token_files(make_skewed_docs(spark), str(tmp_path), TOKENIZER_PATH)
    assert (
        max(orc.ORCFile(path).nrows for path in (tmp_path / "tokens").glob("*.orc"))
        < 1600
    )
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == sorted(
        [*range(0, 4000, 4), *[7] * 3000]
    )
    assert [row.start for row in stored_rows] == list(range(0, 8000, 2))


def test_token_files_have_stripes_run_length_encoding_and_bloom_filters(
    spark, tmp_path
):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    write_token_files(docs, str(tmp_path), TOKENIZER_PATH, stripe_bytes=2**16)
    path = str(max((tmp_path / "tokens").glob("*.orc"), key=os.path.getsize))
    assert orc.ORCFile(path).nstripes > 1
    assert orc.ORCFile(path).row_index_stride == 1000

    org_apache = spark.sparkContext._jvm.org.apache
    options = org_apache.orc.OrcFile.readerOptions(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    reader = org_apache.orc.OrcFile.createReader(
        org_apache.hadoop.fs.Path(path), options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0)).toString()
    assert (
        "BLOOM_FILTER_UTF8" in footer
        and "ROW_INDEX" in footer
        and "DIRECT_V2" in footer
    )

    filtered_df = read_token_files(spark, str(tmp_path)).where("doc_id = 777")
    assert (
        "EqualTo(doc_id,777)" in get_query_plan(filtered_df)
        and filtered_df.count() == 1
    )


def test_token_file_summary_matches_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    expected = []
    start = 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 0]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert to_sorted_tuples(
        queries.token_id_files(spark, small_dir)
    ) == to_sorted_tuples(expected)
