"""Document keys and skew-aware joins for attaching results back to documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.ordering import SortKeys
from vegloom.distributed.skew import get_target_parallelism, tiled_join
from vegloom.distributed.staging import stage_and_check_size

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Approximate rows per task from each side of a many-to-many join on a hot key.
TILE_ROWS = 100_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*extra_cols: Column) -> Column:
    """Build a composite ``key`` that identifies documents even with null or duplicate ids.

    The key contains the id, a hash of the text and any ``extra_cols``. Rows that match on all of
    these share their results.
    """
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("content"), *extra_cols
    ).alias("key")


def stage_for_join(df: DataFrame) -> DataFrame:
    """Stage one side of a join, with a broadcast hint if it is small. Otherwise it is shuffled."""
    staged, is_small = stage_and_check_size(df)
    return F.broadcast(staged) if is_small else staged


def stage_and_coalesce(df: DataFrame) -> DataFrame:
    """Stage a DataFrame and, if it is small, coalesce it to one partition to avoid shuffles."""
    staged, is_small = stage_and_check_size(df)
    return staged.coalesce(1) if is_small else staged


def range_partition_and_sort(
    df: DataFrame, sort_keys: SortKeys, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows into balanced range partitions, breaking ties by input partition id.

    This spreads a hot key over as many tasks as it fills, and is deterministic under task retries.
    """
    partition_args = [] if num_partitions is None else [num_partitions]
    partitioned = df.repartitionByRange(
        *partition_args, *sort_keys, F.spark_partition_id()
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def anti_join_on_key(docs: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the ``key`` column of ``excluded``."""
    excluded_keys = stage_for_join(excluded.select("key").distinct())
    return docs.join(excluded_keys, key == excluded_keys["key"], "left_anti")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: tuple[str, str],
    tile_rows: int | None = None,
) -> DataFrame:
    """Inner-join ``left`` and ``right`` on a many-to-many join key that may be skewed.

    ``right`` is broadcast if it is small. Otherwise hot keys are split into tiles, salted by each
    side's column in ``salt_by``. Lower ``tile_rows`` for very large rows.
    """
    right, is_small = stage_and_check_size(right, tile_rows)
    if is_small:
        return left.join(F.broadcast(right), key)
    return tiled_join(left, right, [key], salt_by, tile_rows or TILE_ROWS)


def join_group_rows(
    df: DataFrame, groups: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join each row to its group's single row in ``groups``. The join is null-safe.

    ``groups`` must give each group's size in ``n_rows``, and is broadcast if it is small. Otherwise
    a group larger than one task's share of the rows is salted over as many tasks as it would fill.
    """
    df = df.withColumn("_group", F.struct(key))
    groups, is_small = stage_and_check_size(
        groups.withColumn("_group", F.struct(key)).drop(key)
    )
    if is_small:
        return df.join(F.broadcast(groups), "_group").drop("_group")

    total_rows = groups.agg(F.sum("n_rows")).first()[0] or 1
    n_salts = F.ceil(
        F.col("n_rows") * (get_target_parallelism(df.sparkSession) / total_rows)
    )
    # Safe to broadcast: there are always fewer hot keys than tasks.
    hot_keys = F.broadcast(
        groups.select("_group", n_salts.alias("_salts")).where("_salts > 1")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_rows = df.join(hot_keys, "_group", "left").withColumn("_salt", salt)
    salted_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_rows.join(salted_groups, ["_group", "_salt"]).drop(
        "_group", "_salt", "_salts"
    )
