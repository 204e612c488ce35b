"""Check whether candidate sort keys make the export deterministic."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import null_safe_hash
from vegloom.operators.records import CELL_KEY, cell_records, cell_values
from vegloom.sources.tables import count_ties_and_nulls


def check_sort_keys(
    observations: DataFrame, candidates: Sequence[Sequence[str]]
) -> DataFrame:
    """Count the ties, nulls and resulting non-deterministic cells for each candidate sort key.

    The export requires a key with no ties and no nulls. Such keys are flagged ``accepted``.
    """
    sort_cols = dict.fromkeys(name for order_by in candidates for name in order_by)
    aliases = {name: f"_order{index}" for index, name in enumerate(sort_cols)}
    conflicts = stage(_get_conflicting_records(observations, aliases))
    results = (
        _check_sort_key(
            observations, order_by, conflicts, [aliases[name] for name in order_by]
        )
        for order_by in candidates
    )
    return reduce(DataFrame.union, results)


def _get_conflicting_records(
    observations: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return the records of cells with multiple values. Only these cells depend on sort order.

    A hash collision between cells is harmless, since it only lets extra records through.
    """
    rows = observations.withColumns(
        {alias: F.col(name) for name, alias in aliases.items()}
    )
    records = cell_values(cell_records(rows, list(aliases.values()))).select(
        *CELL_KEY, "value", *aliases.values(), null_safe_hash(*CELL_KEY).alias("cell")
    )
    conflicting_cells = (
        records.groupBy("cell").agg(*_build_min_max_aggs()).where("low != high")
    )
    return records.join(conflicting_cells, "cell", "left_semi").drop("cell")


def _build_min_max_aggs() -> tuple[Column, Column]:
    # Wrap the value in a struct so that nulls are compared rather than ignored.
    value = F.struct("value")
    return F.min(value).alias("low"), F.max(value).alias("high")


def _check_sort_key(
    observations: DataFrame,
    order_by: Sequence[str],
    records: DataFrame,
    aliases: Sequence[str],
) -> DataFrame:
    nulls_last_keys = (F.struct(F.isnull(name), name).alias(name) for name in aliases)
    key_with_conflict_flag = F.struct(
        "place", (F.col("low") != F.col("high")).alias("undecided")
    )
    nondeterministic_count = (
        records.groupBy(*CELL_KEY, F.struct(*nulls_last_keys).alias("place"))
        .agg(*_build_min_max_aggs())
        .groupBy(*CELL_KEY)
        .agg(F.min(key_with_conflict_flag).alias("earliest"))
        .agg(F.count_if("earliest.undecided"))
    )
    return count_ties_and_nulls(observations, order_by).select(
        F.lit(",".join(order_by)).alias("order_by"),
        "n_tied",
        "n_null",
        nondeterministic_count.scalar().alias("n_undecided"),
        (F.col("n_tied") + F.col("n_null") == 0).alias("accepted"),
    )
