"""Turn raw documents into sharded training data: filter, deduplicate, decontaminate, mix, shard.

Each stage consumes the full output of the previous one and preserves all input columns, regardless
of name. Stages never truncate long texts, and return an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path, scratch_scope
from vegloom.llm.decontamination import drop_contaminated
from vegloom.llm.minhash import MinHash
from vegloom.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from vegloom.llm.near_duplicates import drop_near_duplicates
from vegloom.llm.quality_rules import drop_low_quality
from vegloom.llm.sharding import assign_shards, sort_by_shard
from vegloom.session import build_session
from vegloom.sources.tables import load_table

SHINGLE_SETTING = "spark.vegloom.shingleWords"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts are dropped, and long texts are evaluated in full. Values exactly at a
    threshold pass. Null ids, null sources, duplicate rows and all input columns are preserved.
    Empty input produces empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each group of documents that share at least 80% of their shingles.

    The shingle size is set by ``spark.vegloom.shingleWords`` and defaults to five words. Smaller
    shingles match more heavily edited copies. Null texts, empty texts and rows with a null id never
    match, and long texts are compared in full. Duplicate rows are reduced to one, and all input
    columns are preserved. Empty input produces empty output.
    """
    shingle_words = int(spark.conf.get(SHINGLE_SETTING, str(MinHash.shingle_words)))
    return drop_near_duplicates(docs, MinHash(shingle_words=shingle_words))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and long texts are searched in full. A match exactly at a
    threshold counts as contamination. Null ids have no effect, duplicate rows are kept or dropped
    together, and all input columns are preserved. Empty input produces empty output.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match cyclic source weights of 1, 2 and 3.

    Null and empty texts are dropped, and long texts are never split. The null source is ordered
    last, and rounding ties include the document. Duplicate rows are sampled together, even with a
    null id, and all input columns are preserved. Empty input produces empty output.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to one of 64 shards and sort the rows by shard.

    Rows with the same id, including duplicates, share a shard. Rows with a null id are sharded by
    text, even if it is null, empty or very long. An existing ``shard`` column is renamed to
    ``input_shard``. Empty input produces empty output.
    """
    return sort_by_shard(assign_shards(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write its output, since scratch data is lost on application exit."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the shard=<n> folders"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.partitionBy("shard").parquet(args.out)


if __name__ == "__main__":
    main()
