"""Checksums for report files, computed on the executors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.folders import Folder
from vegloom.sources.sheets import NO_CHECKSUM_FS_OPTIONS


def compute_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, n_bytes, sha256)`` for every file under ``path``, recursively.

    ``file`` is relative to ``path``. Empty and hidden files are skipped, and a missing directory
    returns no rows. Each file must fit in a single task's memory.
    """
    folder = Folder(spark, path)
    if not folder.exists():
        return spark.range(0).selectExpr("'' AS file", "id AS n_bytes", "'' AS sha256")
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, **NO_CHECKSUM_FS_OPTIONS
    )
    return files_df.select(
        F.substr("path", F.lit(len(f"{folder.qualified()}/") + 1)).alias("file"),
        F.col("length").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def find_checksum_mismatches(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return ``(file, fault)`` for each file that is ``missing``, ``unexpected`` or ``altered``."""
    mismatch_type = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("expected"), "unexpected")
        .otherwise("altered")
    )
    return (
        expected_df.selectExpr("file", "sha256 AS expected")
        .join(actual_df.selectExpr("file", "sha256 AS found"), "file", "full")
        .where("NOT expected <=> found")
        .select("file", mismatch_type.alias("fault"))
    )
