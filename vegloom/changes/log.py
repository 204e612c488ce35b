"""Change log semantics and helpers.

A change is either a full-row upsert or a delete. For each ``src_seq``, the change with the greatest
``(changed_at, change_id)`` wins, regardless of arrival order. Redeliveries are exact duplicates.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DELETE_OP = "D"

# Metadata columns identifying the change that last upserted or deleted a stored row.
CHANGE_METADATA_SCHEMA = "changed_at timestamp, change_id bigint, deleted boolean"


def is_delete() -> Column:
    """Return a predicate that is true for deletes. Any other operation is an upsert."""
    return F.col("op") == DELETE_OP


def change_sort_key() -> Column:
    """Return the sort key that orders a row's changes from oldest to newest."""
    return F.struct("changed_at", "change_id")


def with_empty_change_metadata(df: DataFrame) -> DataFrame:
    """Add empty ``CHANGE_METADATA_SCHEMA`` columns to initial rows, so any change supersedes them."""
    return df.selectExpr(
        "*", "NULL AS changed_at", "NULL AS change_id", "false AS deleted"
    )


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest change per ``src_seq``, with its change metadata and ``columns``."""
    change = F.struct("changed_at", "change_id", is_delete().alias("deleted"), *columns)
    latest_df = changes.groupBy("src_seq").agg(
        F.max_by(change, change_sort_key()).alias("change")
    )
    return latest_df.select("src_seq", "change.*")


def filter_newer_than_stored(
    latest_changes: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Keep changes newer than the stored row, if any, and add that row's columns as ``old_*``."""
    old_df = stored_df.withColumnsRenamed(
        {name: f"old_{name}" for name in stored_df.columns if name != "src_seq"}
    )
    is_newer = change_sort_key() > F.struct("old_changed_at", "old_change_id")
    return latest_changes.join(old_df, "src_seq", "left").where(
        F.isnull("old_change_id") | is_newer
    )


def split_by_arrival(
    df: DataFrame, arrival_time: Column, n_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches of similar size by a numeric arrival time."""
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = (
        df.agg(F.percentile_approx(arrival_time, quantiles)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [df]
    inner_ranges = [
        (arrival_time > low) & (arrival_time <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.where(predicate)
        for predicate in (
            arrival_time <= bounds[0],
            *inner_ranges,
            arrival_time > bounds[-1],
        )
    ]
