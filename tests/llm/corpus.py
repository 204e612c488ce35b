"""Synthetic documents and helpers for the tests."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "key doc content size target copies kept shard slot spans n_tokens score host".split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int = 60) -> str:
    """Generate sentences of random words, three per line. Different seeds have minimal overlap."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("ghiklmnoprstué", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


EDGE_CASE_ROWS = [
    (-1, None, "web"),
    (-2, "", None),
    (-3, " \t\r\n\x0b\x0c", "web"),
    (-4, "one", ""),
    (-5, "\ufeffé\x00 😀\u00a0\u2003 漢字 İß\r\n\n\x1c<|endoftext|>  it's ", "web"),
    (-6, generate_text(-6000, 30_000), "books"),
    (-7, "z" * 60_000, "books"),
    (-8, generate_text(8000), None),
    (-9, generate_text(9000), "web"),
    (-9, generate_text(9000), "web"),
    (-10, generate_text(10_000), "web"),
    (-10, generate_text(11_000), "books"),
    (None, generate_text(12_000), "web"),
    (None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, source)`` rows and add the conflicting columns."""
    return make_df(spark, DOCS_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def make_skewed_docs(spark: SparkSession) -> DataFrame:
    """Create 4,000 documents in 16 partitions, 75% of which are duplicates of a single row."""
    ids_df = spark.range(4000, numPartitions=16)
    return ids_df.selectExpr("if(id % 4 = 0, id, 7) AS doc_id", "'same' AS text")


def make_doc_rows(texts: Iterable[str], source: str = "web") -> list[tuple]:
    """Build one document row per text, with sequential ids starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples for order-independent comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def run_sql_on_table(data_dir: str, table_name: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.register(table_name, ds.dataset(f"{data_dir}/{table_name}.parquet"))
        return pa.table(connection.sql(sql))
