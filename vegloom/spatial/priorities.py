"""Greedy set multicover: select a small set of grid squares covering every protected plant."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import literal_array
from vegloom.operators.records import cell_records
from vegloom.operators.surveys import survey_points
from vegloom.taxonomy.checklist import deduplicate_by_name, resolve_synonyms

_SQUARE_KEY = ["square_x", "square_y"]
_SELECTION_SCHEMA = (
    "struct<priority int, square_x int, square_y int, "
    "n_protected bigint, gain bigint, n_secured bigint>"
)


def select_priority_squares(
    observations: DataFrame,
    checklist: DataFrame,
    locations: DataFrame,
    target_coverage: int = 3,
    square_size_m: int = 1000,
    shortlist: int = 100,
) -> DataFrame:
    """Greedily select squares until each protected plant is covered ``target_coverage`` times.

    Each step selects the square with the highest ``gain``, its number of plants still below the
    target. Ties are broken by lowest ``square_x``, then ``square_y``. Synonyms are resolved to
    accepted names. ``n_secured`` is the number of plants at the target after selecting the square.

    Each pass ranks all squares and collects the top ``shortlist`` candidates to the driver. Gains
    never increase, so selection is exact while the best candidate ranks no lower than the last
    candidate did at the start of the pass.
    """
    squares = stage(
        collect_protected_taxa_by_square(
            observations, checklist, locations, square_size_m
        )
    )
    coverage, selected = Counter(), []
    while candidates := _get_top_squares(
        squares, selected, coverage, target_coverage, shortlist
    ):
        for square, gain in _select_greedy_batch(
            candidates, coverage, target_coverage, is_all=len(candidates) < shortlist
        ):
            coverage.update(square.plants)
            metrics = {
                "priority": len(selected) + 1,
                "n_protected": len(square.plants),
                "gain": gain,
                "n_secured": sum(
                    count >= target_coverage for count in coverage.values()
                ),
            }
            selected.append(metrics | {axis: square[axis] for axis in _SQUARE_KEY})
    selected_rows = F.inline(literal_array(selected, _SELECTION_SCHEMA))
    return observations.sparkSession.range(1, numPartitions=1).select(selected_rows)


def collect_protected_taxa_by_square(
    observations: DataFrame,
    checklist: DataFrame,
    locations: DataFrame,
    square_size_m: int,
) -> DataFrame:
    """Return each square's protected taxon ids as a sorted ``plants`` array.

    The array length is bounded by the size of the checklist.
    """
    protected = checklist.where("watch_status = 'protected'").selectExpr(
        "taxon_id AS accepted_id"
    )
    name_lookup = stage(
        deduplicate_by_name(checklist)
        .join(resolve_synonyms(checklist), "taxon_id")
        .join(protected, "accepted_id", "left_semi")
        .select("taxon", "accepted_id")
    )
    return (
        cell_records(observations)
        .select("survey", "taxon")
        .join(name_lookup, "taxon")
        .select("survey", "accepted_id")
        .distinct()
        .join(survey_points(locations, square_size_m), "survey")
        .groupBy(_SQUARE_KEY)
        .agg(F.sort_array(F.collect_set("accepted_id")).alias("plants"))
    )


def _get_top_squares(
    squares: DataFrame,
    selected: list[dict],
    coverage: Counter,
    target_coverage: int,
    limit: int,
) -> list[Row]:
    """Return up to ``limit`` unselected squares in descending order of ``gain``.

    Among squares with the same ``needed`` plants, at most ``target_coverage`` can ever be
    selected, so the rest are pruned.
    """
    covered_taxa = literal_array(
        (taxon_id for taxon_id, n in coverage.items() if n >= target_coverage), "bigint"
    )
    selected_keys = literal_array(
        ([row[axis] for axis in _SQUARE_KEY] for row in selected), "array<int>"
    )
    needed_window = Window.partitionBy("needed").orderBy(_SQUARE_KEY)
    return (
        squares.withColumn("needed", F.array_except("plants", covered_taxa))
        .withColumn("gain", F.size("needed"))
        .where(
            (F.col("gain") > 0)
            & ~F.array_contains(selected_keys, F.array(*_SQUARE_KEY))
        )
        .withColumn("turn", F.row_number().over(needed_window))
        .where(F.col("turn") <= target_coverage)
        .orderBy(F.desc("gain"), *_SQUARE_KEY)
        .select(*_SQUARE_KEY, "plants", "gain")
        .take(limit)
    )


def _select_greedy_batch(
    candidates: list[Row], coverage: Counter, target_coverage: int, is_all: bool
) -> Iterator[tuple[Row, int]]:
    """Yield ``(square, gain)`` in greedy order until a non-candidate square could rank higher."""

    def sort_key(square: Row) -> tuple[int, int, int]:
        gain = sum(coverage[taxon_id] < target_coverage for taxon_id in square.plants)
        return -gain, square.square_x, square.square_y

    remaining = list(candidates)
    cutoff = sort_key(candidates[-1])
    while remaining:
        square = min(remaining, key=sort_key)
        gain = -sort_key(square)[0]
        if not gain or (sort_key(square) > cutoff and not is_all):
            return
        remaining.remove(square)
        yield square, gain
