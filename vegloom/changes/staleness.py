"""Detection of saved reports made stale by source changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.changes.log import get_latest_changes
from vegloom.distributed.staging import stage
from vegloom.operators.filters import FILTERED_SOURCE_COLUMNS
from vegloom.operators.requests import (
    explode_request_ids,
    match_rows_to_requests,
    filter_valid_requests,
)
from vegloom.schema import SOURCE_COLUMNS


def stale_reports(
    observations: DataFrame, changes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the rows added to, removed from or updated in each valid request's result set.

    Request filters are evaluated only on the before and after images of rows that actually changed.
    """
    before_df = observations.select(
        "src_seq", F.struct(*SOURCE_COLUMNS).alias("before")
    )
    after_image = F.when(~F.col("deleted"), F.struct(*SOURCE_COLUMNS)).alias("after")
    row_images_df = stage(
        get_latest_changes(changes, SOURCE_COLUMNS)
        .select("src_seq", after_image)
        .join(before_df, "src_seq", "left")
        .where(~F.equal_null("before", "after"))
        .select(
            "src_seq", F.posexplode(F.array("before", "after")).alias("side", "row")
        )
        .where(F.col("row").isNotNull())
        .select("src_seq", "side", *(f"row.{name}" for name in FILTERED_SOURCE_COLUMNS))
    )
    matched_before = F.col("was_kept")
    matches_after = F.col("is_kept")
    count_conditions = {
        "n_entered": ~matched_before,
        "n_left": ~matches_after,
        "n_altered": matched_before & matches_after,
    }
    counts_df = (
        explode_request_ids(match_rows_to_requests(row_images_df, requests))
        .groupBy("request_id", "src_seq")
        .agg(
            (F.min("side") == 0).alias("was_kept"),
            (F.max("side") == 1).alias("is_kept"),
        )
        .groupBy("request_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    return (
        filter_valid_requests(requests)
        .join(counts_df, "request_id", "left")
        .select(
            "request_id", *count_conditions, F.isnotnull("n_altered").alias("stale")
        )
        .fillna(0)
    )
