"""Tests for the distributed primitives that spread hot keys across tasks."""

import random
import threading
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import make_df, to_sorted_rows
from vegloom.distributed.components import connected_components
from vegloom.distributed.ordering import add_row_numbers, add_running_totals
from vegloom.distributed.skew import tiled_join, with_group_totals
from vegloom.distributed.staging import (
    new_scratch_path,
    scratch_scope,
    run_concurrently,
    stage,
    stage_large_rows,
)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple[str, int, int]]:
    """Return sorted ``(group, key, amount)`` rows with extreme keys and about half in one group."""
    rng = random.Random(1)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-900, 900), 598)]
    return sorted((rng.choice("mmmmmabyz_"), key, rng.randrange(-5, 9)) for key in keys)


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    shuffled_rows = random.Random(2).sample(skewed_rows, len(skewed_rows))
    return stage(make_df(spark, "group string, key bigint, amount int", shuffled_rows))


def _max_partition_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("either_size")
def test_row_numbers_are_consecutive_and_ordered(skewed, skewed_rows):
    numbered_df = add_row_numbers(skewed, "position", ["key"], start=0)
    keys = sorted(key for _, key, _ in skewed_rows)
    assert to_sorted_rows(numbered_df.select("position", "key")) == list(
        enumerate(keys)
    )


@pytest.mark.usefixtures("either_size")
def test_row_numbers_and_running_totals_reset_per_group(skewed, skewed_rows):
    numbered_df = add_row_numbers(skewed, "position", ["key"], within=["group"])
    totals_df = add_running_totals(
        numbered_df, {"total": F.col("amount")}, ["key"], within=["group"]
    )
    expected = []
    for group in sorted({row[0] for row in skewed_rows}):
        group_rows = [row for row in skewed_rows if row[0] == group]
        totals = enumerate(accumulate(amount for _, _, amount in group_rows), start=1)
        expected += [
            row + window_values for row, window_values in zip(group_rows, totals)
        ]
    assert to_sorted_rows(totals_df) == expected


@pytest.mark.usefixtures("as_if_large")
def test_group_totals_spread_single_group_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "string(id < 0) AS group")
    totals_df = with_group_totals(
        df, ["group"], "id", {"highest": (F.max, F.col("id"))}
    )
    assert to_sorted_rows(totals_df.groupBy("highest").count()) == [(3999, 4000)]
    assert _max_partition_share(totals_df) < 0.6


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_matches_inner_join_and_spreads_hot_key(skewed):
    left, right = (skewed.selectExpr("group", f"key AS {side}") for side in "ab")
    joined_df = tiled_join(left, right, ["group"], ("a", "b"), tile_rows=40)
    assert to_sorted_rows(joined_df.select("group", "a", "b")) == to_sorted_rows(
        left.join(right, "group")
    )
    assert _max_partition_share(joined_df) < 0.4


@pytest.mark.usefixtures("either_size")
def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(200), 200)
    star, cycle = range(1000, 1200), [-1, -2, -3]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle * 2, [*cycle[1:], *cycle]),
    ]
    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components = labels_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in components) == [
        sorted(cycle),
        sorted(chain),
        [*star],
    ]
    assert all(component in nodes for component, nodes in components)


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_staged_path(staged_df) -> Path:
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    unscoped_path = get_staged_path(stage(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_staged_path(stage(spark.range(3)))
        assert scoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_path.exists(), scoped_path.exists()) == (True, False)


def test_concurrent_steps_overlap_and_inherit_scope_and_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def step():
        barrier.wait()
        return Path(new_scratch_path(spark, "step")).parent, sc.getLocalProperty(
            "owner"
        )

    sc.setLocalProperty("owner", "caller")
    with scratch_scope(spark):
        scope_dir = Path(new_scratch_path(spark, "caller")).parent
        results = run_concurrently(spark, step, step)
    sc.setLocalProperty("owner", None)
    assert results == [(scope_dir, "caller")] * 2


def test_step_failure_is_raised_after_other_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(stage(spark.range(3)).count())
        )
    assert counts == [3]


def test_cluster_without_checkpoint_dir_raises():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=fake_sc, conf={}), "stage")


def test_large_rows_are_staged_in_small_row_groups(spark):
    staged_df = stage_large_rows(spark.range(10, numPartitions=1), rows_at_once=4)
    metadata = pq.read_metadata(urlparse(staged_df.inputFiles()[0]).path)
    assert [metadata.row_group(n).num_rows for n in range(metadata.num_row_groups)] == [
        4,
        4,
        2,
    ]
