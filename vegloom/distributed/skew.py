"""Skew-resistant joins and group aggregates that spread hot keys across tasks."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage

# An aggregate that can be reapplied to its own partial results, such as sum, min or max.
MergeableAggregate = Callable[[Column], Column]

# The name of an additional join key, and the transform that adds it to either side of the join.
Refinement = tuple[str, Callable[[DataFrame], DataFrame]]

# Lets a join skip the shuffle when both sides are co-partitioned on a subset of the join keys.
TILED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a compute-heavy step."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, unless the DataFrame already has that many."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, tuple[MergeableAggregate, Column]],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, as a skew-resistant alternative to a window over ``keys``.

    Groups are salted on ``salt_by``, which should vary within each group, so a single task only
    merges one partial aggregate per salt. Rows with a null key are dropped, as are groups that
    fail ``having``.
    """
    n_salts = F.lit(get_target_parallelism(df.sparkSession))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), n_salts))
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(F.col(name)).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    if having is not None:
        totals_df = totals_df.where(having)
    return salted_df.join(totals_df, [*keys, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: tuple[str, str],
    tile_rows: int = 1000,
    min_tasks: int = 1,
    refine: Refinement | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, splitting skewed keys into tiles that run in separate tasks.

    Each tile joins about ``tile_rows`` rows per side, assigned by hashing that side's ``salt_by``
    column. Nearly all keys fit in a single tile and are not replicated.

    ``refine`` transforms both sides of each tile into rows with an additional join key. With
    ``TILED_JOIN_CONF`` set, those rows are never shuffled: each task runs a hash join with the
    left as the build side and the right as the streamed side.
    """
    keys = list(keys)
    tagged_keys_df = left.select(*keys, F.lit(True).alias("_left")).unionByName(
        right.select(*keys, F.lit(False).alias("_left"))
    )
    skewed_keys_df = stage(
        tagged_keys_df.groupBy(*keys)
        .agg(
            F.ceil(F.count_if(F.col("_left")) / tile_rows).alias("_n_left_band"),
            F.ceil(F.count_if(~F.col("_left")) / tile_rows).alias("_n_right_band"),
        )
        .where(F.col("_n_left_band") * F.col("_n_right_band") > 1)
    )
    tile_keys = [*keys, "_left_band", "_right_band"]

    def assign_tiles(
        df: DataFrame, salt_col: str, own_band: str, other_band: str
    ) -> DataFrame:
        n_own, n_other = (
            F.coalesce(f"_n{band}", F.lit(1)) for band in (own_band, other_band)
        )
        # Set the partition count explicitly: tiles are small in bytes but expensive to compute.
        return (
            df.join(skewed_keys_df, keys, "left")
            .withColumn(own_band, F.pmod(F.xxhash64(salt_col), n_own))
            .select(
                *df.columns,
                own_band,
                F.explode(F.sequence(F.lit(0), n_other - 1)).alias(other_band),
            )
            .repartition(
                max(get_target_parallelism(df.sparkSession), min_tasks), *tile_keys
            )
        )

    left_tiles = assign_tiles(left, salt_by[0], "_left_band", "_right_band")
    right_tiles = assign_tiles(right, salt_by[1], "_right_band", "_left_band")
    if refine is None:
        joined_df = left_tiles.hint("merge").join(right_tiles, tile_keys)
    else:
        extra_key, add_key = refine
        joined_df = (
            add_key(left_tiles)
            .hint("shuffle_hash")
            .join(add_key(right_tiles), [*tile_keys, extra_key])
        )
    return joined_df.drop("_left_band", "_right_band")
