"""Two-way indicator table: surveys ordered by vegetation type, taxa by their preferred type.

Groups are named by their path in the division tree: ``*`` is the root and ``*01`` is the right child
of its left child. Internally a path is a *node* number in binary, with the leading 1 as the ``*``.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.ecology.matrix import Block, build_presence_matrix
from vegloom.functions.abundance import weight_tenths
from vegloom.models.division import Hierarchy, divide_surveys
from vegloom.operators.grid import ReportTables
from vegloom.operators.records import (
    CELL_KEY,
    default_stratum,
    survey_cells,
    taxon_records,
)

# Cover code thresholds, in tenths. Each one reached adds a pseudospecies, so abundance also counts.
CUT_LEVELS = (0, 20, 30, 40)

# A taxon prefers one side of a division if it is at least this many times as frequent there.
PREFERENCE_RATIO = 2

# Group for surveys without taxa and matrix rows without a survey. Sorted last.
UNCLASSIFIED = "unclassified"

_INDICATOR_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_surveys": pa.int64(), "eigenvalue": pa.float64()}
    | {"threshold": pa.int32(), "column": pa.int64(), "sign": pa.int32()}
)


@dataclass(frozen=True)
class TwoWayTable:
    """The classified ``surveys`` and matrix rows (``taxa``), with ``indicators`` and ``cells``.

    ``indicators`` has one row per division and indicator. A survey belongs to the right-hand group
    if the sum of ``sign`` over its indicators with at least ``min_cover`` reaches ``threshold``.
    """

    surveys: DataFrame
    taxa: DataFrame
    indicators: DataFrame
    cells: DataFrame

    def entries(self) -> DataFrame:
        """Return every cell with its new position and its survey and taxon groups.

        Unclassified surveys and matrix rows have no cells, so each appears once with nulls in the
        other axis's columns.
        """
        classified = self.cells.join(self.surveys, "survey").join(
            self.taxa, ["stratum", "taxon"]
        )
        return (
            classified.select(*self.surveys.columns, *self.taxa.columns, "value")
            .unionByName(
                self.surveys.where(F.col("survey_group") == UNCLASSIFIED), True
            )
            .unionByName(self.taxa.where(F.col("taxon_group") == UNCLASSIFIED), True)
        )

    def rearrange(self, report: ReportTables) -> ReportTables:
        """Return the report with its columns and rows in this table's order, ready for assembly."""
        return replace(
            report,
            surveys=self.surveys.select(report.surveys.columns),
            taxa=self.taxa.select(report.taxa.columns),
        )


def two_way_indicator_table(
    observations: DataFrame, n_levels: int = 5, min_group: int = 5
) -> TwoWayTable:
    """Classify surveys by divisive hierarchical clustering, then order the taxa to match.

    Each taxon is assigned to the deepest group that it prefers at every division from the root.
    Its rows are aligned with that group, so high-fidelity taxa form blocks along the diagonal and
    widespread taxa fall between the blocks that they span.
    """
    tenths = F.coalesce(weight_tenths(F.col("protocol"), F.col("abundance")), F.lit(0))
    cells = stage(
        survey_cells(observations).select(*CELL_KEY, "value", tenths.alias("tenths"))
    )
    cuts_reached = F.filter(F.lit(list(CUT_LEVELS)), lambda cut: cut <= F.col("tenths"))
    max_cover = cells.groupBy("survey", "taxon").agg(F.max("tenths").alias("tenths"))
    matrix = build_presence_matrix(
        max_cover.withColumn("cut", F.explode(cuts_reached)), 1, ["taxon", "cut"]
    )

    matrix.check_model_size(1)
    taxon_hashes = (
        matrix.taxa.select("column", F.xxhash64("taxon")).toArrow().sort_by("column")
    )
    tree = divide_surveys(matrix, taxon_hashes[1].to_numpy(), n_levels, min_group)

    indicators = (
        _build_indicator_table(observations.sparkSession, tree)
        .join(matrix.taxa.drop("n_surveys"), "column")
        .withColumns(
            {"group": _node_path(F.col("node")), "min_cover": F.col("cut") / 10}
        )
        .select(
            "group",
            "n_surveys",
            "eigenvalue",
            "threshold",
            "taxon",
            "min_cover",
            "sign",
        )
    )
    child_group = F.concat("group", F.when(F.col("sign") > 0, "1").otherwise("0"))
    indicated_groups = indicators.groupBy("taxon").agg(
        F.array_join(F.sort_array(F.collect_list(child_group)), " ").alias(
            "indicator_of"
        )
    )

    position = F.col("values")[0]
    node = F.col("values")[1]
    surveys = matrix.per_survey(lambda block: _compute_survey_positions(tree, block))
    rows = (
        cells.select("stratum", "taxon")
        .distinct()
        .join(
            matrix.per_taxon(_compute_taxon_positions(tree)).where(F.col("cut") == 0),
            "taxon",
        )
        .join(indicated_groups, "taxon", "left")
    )
    all_surveys = (
        observations.select(F.col("numero_releve").alias("survey")).dropna().distinct()
    )
    all_rows = (
        default_stratum(taxon_records(observations))
        .select("stratum", "taxon")
        .distinct()
    )
    surveys = all_surveys.join(surveys, "survey", "left")
    rows = all_rows.join(rows, ["stratum", "taxon"], "left")
    return TwoWayTable(
        surveys=add_row_numbers(
            surveys, "survey_pos", [position.asc_nulls_last(), "survey"]
        ).select("survey_pos", "survey", _node_path(node).alias("survey_group")),
        taxa=add_row_numbers(
            rows, "taxon_pos", [F.asc_nulls_last("values"), "taxon", "stratum"]
        ).select(
            "taxon_pos",
            "stratum",
            "taxon",
            _node_path(node).alias("taxon_group"),
            "indicator_of",
        ),
        indicators=indicators,
        cells=cells.drop("tenths"),
    )


def _node_path(node: Column) -> Column:
    return F.coalesce(
        F.overlay(F.bin(node.cast("long")), F.lit("*"), 1), F.lit(UNCLASSIFIED)
    )


def _compute_survey_positions(tree: Hierarchy, block: Block) -> np.ndarray:
    """Return the left-to-right index and node number of each survey's leaf group."""
    nodes = np.ones(1)
    for level in tree.levels:
        children = np.stack([2 * nodes, 2 * nodes + 1], axis=1)
        nodes = np.where(level.divided[:, None], children, nodes[:, None]).ravel()
    groups = tree.groups(block)
    return np.stack([groups, nodes[groups]], axis=1)


def _compute_taxon_positions(tree: Hierarchy) -> np.ndarray:
    """Return, per column, its preferred group's midpoint and node, and its own mean position."""
    columns = np.arange(tree.counts.shape[1])
    groups = np.zeros_like(columns)
    depths = np.zeros_like(columns)
    for depth, level in enumerate(tree.levels):
        frequencies = tree.shares(depth + 1)
        left = frequencies[2 * groups, columns]
        right = frequencies[2 * groups + 1, columns]
        has_preference = np.maximum(left, right) >= PREFERENCE_RATIO * np.minimum(
            left, right
        )
        descends = (depths == depth) & level.divided[groups] & has_preference
        groups = np.where(descends, 2 * groups + (right > left), groups)
        depths = depths + descends
    frequencies = tree.shares(len(tree.levels))
    mean_position = np.arange(len(frequencies)) @ frequencies / frequencies.sum(axis=0)
    return np.stack(
        [(groups + 0.5) / 2**depths, 2**depths + groups, mean_position], axis=1
    )


def _build_indicator_table(spark: SparkSession, tree: Hierarchy) -> DataFrame:
    rows = [
        {
            "node": 2**depth + group,
            "n_surveys": int(tree.sizes.reshape(2**depth, -1)[group].sum()),
            "eigenvalue": level.eigenvalues[group],
            "threshold": level.thresholds[group],
            "column": column,
            "sign": int(level.indicators[group, column]),
        }
        for depth, level in enumerate(tree.levels)
        for group, column in np.argwhere(level.indicators)
        if level.divided[group]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _INDICATOR_SCHEMA))
