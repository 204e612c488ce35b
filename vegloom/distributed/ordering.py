"""Row numbers and running totals without shuffling a large table or group to a single task.

Rows are range-partitioned by group and sort key. Each partition is processed independently, then
offset by the totals of preceding partitions, so a large group can span many partitions. The input
is materialised and its size checked first; a small input is coalesced to a single partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage, stage_and_check_size

SortKeys = Sequence[str | Column]


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: SortKeys,
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers that restart in each ``within`` group.

    ``order_by`` must have no ties and the group columns must not be null. The input is eagerly
    materialised once, so the result is cheap to reuse.
    """
    partitioned_df, is_single_partition = _range_partition(df, [*within, *order_by])
    if is_single_partition:
        row_number = F.row_number().over(_partition_window(order_by, within)).cast(
            "long"
        ) + (start - 1)
    else:
        subtotals_df = partitioned_df.groupBy("_slice", *within).agg(
            F.count("*").alias(output_col), F.min("_serial").alias("_origin")
        )
        partitioned_df = _add_partition_offsets(
            partitioned_df, subtotals_df, [output_col], within
        )
        row_number = F.col(output_col) + (F.col("_serial") - F.col("_origin")) + start
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def add_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: SortKeys,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add per-group cumulative sums of the integer ``amounts``, including the current row."""
    partitioned_df, is_single_partition = _range_partition(df, [*within, *order_by])
    running_window = _partition_window(order_by, within).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    if not is_single_partition:
        subtotals_df = partitioned_df.groupBy("_slice", *within).agg(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        partitioned_df = _add_partition_offsets(
            partitioned_df, subtotals_df, list(amounts), within
        )
        totals = {name: F.col(name) + total for name, total in totals.items()}
    return partitioned_df.withColumns(totals).select(*df.columns, *amounts)


def _range_partition(df: DataFrame, sort_keys: SortKeys) -> tuple[DataFrame, bool]:
    """Return the rows with their partition ID in ``_slice``, and a single-partition flag.

    If the flag is false, ``_serial`` numbers each partition's rows consecutively in sort order.
    """
    staged_df, is_small = stage_and_check_size(df)
    if is_small:
        return staged_df.coalesce(1).withColumn("_slice", F.spark_partition_id()), True
    # Range bounds come from a sample, so materialise the partitions before anything relies on them.
    sorted_df = staged_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return stage(sorted_df.withColumns(id_columns)), False


def _partition_window(order_by: SortKeys, within: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_slice", *within).orderBy(*order_by)


def _add_partition_offsets(
    partitioned_df: DataFrame,
    subtotals_df: DataFrame,
    total_cols: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Add each group's totals from preceding partitions.

    ``subtotals_df`` has one row per partition and group.
    """
    running_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = {
        name: F.sum(name).over(running_window) - F.col(name) for name in total_cols
    }
    return partitioned_df.join(
        stage(subtotals_df.withColumns(offsets)), ["_slice", *within]
    )
