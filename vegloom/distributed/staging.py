"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates lineage, and has accurate size statistics. Spark
therefore broadcasts it only when it really is small, and otherwise shuffles both sides of a join,
where adaptive query execution splits skewed keys.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.folders import Folder

# Maximum size in bytes of a staged table that may be sorted or processed in a single task.
SINGLE_TASK_SETTING = "spark.vegloom.singleTaskBytes"
SINGLE_TASK_BYTES = 4 * 2**20

_scratch_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vegloom-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(root: Folder) -> Folder:
    folder = root / f"vegloom-{uuid.uuid4().hex}"
    fs, path = folder.resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the scratch scope or application ends."""
    parent = _scratch_scope.get() or _get_run_folder(
        Folder(spark, _get_scratch_root(spark))
    )
    return (parent / f"{prefix}-{uuid.uuid4().hex}").path


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, by default in its own session."""
    spark = spark or df.sparkSession
    return _materialize(df, Folder(spark, new_scratch_path(spark, "stage")))


def stage_large_rows(df: DataFrame, rows_at_once: int) -> DataFrame:
    """Stage a DataFrame with small row groups, so tasks decode only a few large rows at a time."""
    return stage_and_check_size(df, rows_at_once)[0]


def stage_and_check_size(
    df: DataFrame, rows_at_once: int | None = None
) -> tuple[DataFrame, bool]:
    """Return the staged DataFrame and whether it is small enough for a single task."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "stage"))
    staged_df = _materialize(df, folder, rows_at_once)
    return staged_df, folder.size() <= int(
        spark.conf.get(SINGLE_TASK_SETTING, str(SINGLE_TASK_BYTES))
    )


def _materialize(
    df: DataFrame, folder: Folder, rows_at_once: int | None = None
) -> DataFrame:
    write_options = (
        {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    )
    df.write.options(**write_options).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit, so they do not accumulate in long runs."""
    scope_folder = Folder(spark, new_scratch_path(spark, "scope"))
    token = _scratch_scope.set(scope_folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        fs, path = scope_folder.resolve()
        fs.delete(path, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores, and return their results.

    Each step inherits the caller's job group and scratch scope. Errors are raised only after all
    steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
