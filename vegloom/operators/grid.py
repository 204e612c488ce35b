"""Build the paginated report: attribute rows, a blank row, then the taxon-by-survey matrix.

A report has one column per survey, so it is split into pages that each repeat all rows. A *grid*
has the schema ``(page, row_pos, stratum, label, n_surveys, entries)``. ``entries`` holds only the
non-empty fields, as ``(slot, value)`` with 1-based slots. Non-empty fields are partitioned by page
in a single shuffle, and blank rows and fields are generated within each partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import run_concurrently, stage
from vegloom.functions.values import literal_array
from vegloom.operators.axes import survey_axis, taxon_axis
from vegloom.operators.header import (
    attribute_variants,
    present_attributes,
    survey_header,
)
from vegloom.operators.records import CELL_KEY, survey_cells

PAGE_WIDTH = 250

GRID_COLUMNS = ("page", "row_pos", "stratum", "label", "n_surveys", "entries")

# The join key includes in_matrix because a taxon with an empty stratum may share an attribute's name.
_ROW_KEY = ("in_matrix", "stratum", "label")
_HEADER_ROW_EXPRS = ("false AS in_matrix", "'' AS stratum", "attribute AS label")
_MATRIX_ROW_EXPRS = ("true AS in_matrix", "stratum", "taxon AS label")


@dataclass(frozen=True)
class ReportTables:
    """One or more reports in long format, with a header row for each of the ``attributes``.

    For multiple reports, ``reports`` holds each report's key, and every table starts with those key
    columns. An optional ``attributes`` column in ``reports`` sets the header rows per report. If
    only the header block or only the matrix was requested, the other's tables are ``None``. If
    ``placed`` is true, ``header`` and ``cells`` already include ``survey_pos``, which avoids a join.
    """

    attributes: Sequence[str]
    surveys: DataFrame
    header: DataFrame | None = None
    taxa: DataFrame | None = None
    cells: DataFrame | None = None
    reports: DataFrame | None = None
    placed: bool = False

    @property
    def by(self) -> list[str]:
        """The key columns that identify a report; empty for a single report."""
        return _report_key(self.reports)


def report_tables(
    observations: DataFrame,
    reports: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> ReportTables:
    """Build the long-format tables for a single report, or for each key in ``reports``.

    Each table scans the input separately for the columns it needs, so pass materialized data.
    """
    tables, matrix = run_concurrently(
        observations.sparkSession,
        lambda: header_tables(observations, reports, conventions),
        lambda: _taxa_and_cells(observations, _report_key(reports), conventions),
    )
    return replace(tables, **matrix)


def header_tables(
    observations: DataFrame,
    reports: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> ReportTables:
    """Build only the tables that ``header_block`` needs, without reading taxon records."""
    attributes = present_attributes(observations, conventions.attributes)
    variants = stage(attribute_variants(observations, attributes, _report_key(reports)))
    return variant_tables(variants, attributes, reports, conventions)


def variant_tables(
    variants: DataFrame,
    attributes: Sequence[str],
    reports: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    placed: bool = False,
) -> ReportTables:
    """Build the same tables as ``header_tables`` from materialized ``attribute_variants`` output."""
    by = _report_key(reports)
    # Variants preserve the survey order of the observations and have far fewer rows.
    renamed_variants = variants.withColumnsRenamed(
        {"survey": "numero_releve", "first_seq": "src_seq"}
    )
    if placed:
        surveys = _survey_positions(renamed_variants, by)
        header = survey_header(variants, attributes, by, conventions.separator, surveys)
        return ReportTables(attributes, surveys, header, reports=reports, placed=True)
    surveys, header = run_concurrently(
        variants.sparkSession,
        lambda: _survey_positions(renamed_variants, by),
        lambda: survey_header(variants, attributes, by, conventions.separator),
    )
    return ReportTables(attributes, surveys, header, reports=reports)


def matrix_tables(
    observations: DataFrame,
    reports: DataFrame | None = None,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> ReportTables:
    """Build only the tables that ``taxon_matrix`` needs, without reading survey attributes."""
    by = _report_key(reports)
    surveys, matrix = run_concurrently(
        observations.sparkSession,
        lambda: _survey_positions(observations, by),
        lambda: _taxa_and_cells(observations, by, conventions),
    )
    attributes = present_attributes(observations, conventions.attributes)
    return ReportTables(attributes, surveys, reports=reports, **matrix)


def header_block(
    tables: ReportTables, page_width: int | None = PAGE_WIDTH
) -> DataFrame:
    """Build the grid's header rows: one per attribute, followed by a blank separator."""
    return _build_grid(tables, _header_rows(tables), _header_values(tables), page_width)


def taxon_matrix(
    tables: ReportTables, page_width: int | None = PAGE_WIDTH
) -> DataFrame:
    """Build the grid's matrix rows, repeating every stratum and taxon of the report on each page."""
    return _build_grid(tables, _matrix_rows(tables), _matrix_values(tables), page_width)


def assemble_report(
    tables: ReportTables, page_width: int | None = PAGE_WIDTH
) -> DataFrame:
    """Build the full grid. Page 0 always exists and is the only page if ``page_width`` is ``None``."""
    return _build_grid(tables, *_all_rows_and_values(tables), page_width)


def assemble_from_entries(
    tables: ReportTables, entries: DataFrame, page_width: int | None = PAGE_WIDTH
) -> DataFrame:
    """Build the ``assemble_report`` grid from materialized ``report_entries`` of the same surveys."""
    rows, _ = _all_rows_and_values(tables)
    return _assemble_pages(tables, rows, entries, page_width)


def report_entries(tables: ReportTables) -> DataFrame:
    """Return the unpaginated report's non-empty fields with their ``survey_pos`` and ``row_pos``."""
    return _non_empty_fields(tables, *_all_rows_and_values(tables)).select(
        *tables.by, "survey_pos", "row_pos", "survey", "stratum", "label", "value"
    )


def to_wide_format(grid: DataFrame, page_width: int) -> DataFrame:
    """Replace the grid's ``entries`` with the string columns ``c1`` to ``c<page_width>``."""
    slot_exprs = (
        f"coalesce(try_element_at(entries, {slot}), '') AS c{slot}"
        for slot in range(1, page_width + 1)
    )
    by_slot = grid.withColumn("entries", F.map_from_entries("entries"))
    return by_slot.selectExpr("*", *slot_exprs).drop("entries")


def _report_key(reports: DataFrame | None) -> list[str]:
    return (
        []
        if reports is None
        else [name for name in reports.columns if name != "attributes"]
    )


def _survey_positions(observations: DataFrame, by: Sequence[str]) -> DataFrame:
    return survey_axis(observations, by).drop("first_seq", "n_rows")


def _taxa_and_cells(
    observations: DataFrame, by: Sequence[str], conventions: Conventions
) -> dict[str, DataFrame]:
    return {
        "taxa": taxon_axis(observations, by, conventions).drop("stratum_pos"),
        "cells": survey_cells(observations, by, conventions).select(
            *by, *CELL_KEY, "value"
        ),
    }


def _get_reports(tables: ReportTables) -> DataFrame:
    if tables.reports is None:
        return tables.surveys.sparkSession.range(0, 1, numPartitions=1)
    return tables.reports


def _with_attributes(df: DataFrame, tables: ReportTables) -> DataFrame:
    """Add the ``attributes`` of each row's report, unless the column already exists."""
    if "attributes" in df.columns:
        return df
    if tables.reports is not None and "attributes" in tables.reports.columns:
        return df.join(tables.reports, tables.by)
    return df.withColumn("attributes", literal_array(tables.attributes))


def _header_rows(tables: ReportTables) -> DataFrame:
    return (
        _with_attributes(_get_reports(tables), tables)
        .selectExpr(
            "*", "posexplode(array_append(attributes, '')) AS (index, attribute)"
        )
        .selectExpr(*tables.by, "index + 1L AS row_pos", *_HEADER_ROW_EXPRS)
    )


def _matrix_rows(tables: ReportTables) -> DataFrame:
    return _with_attributes(tables.taxa, tables).selectExpr(
        *tables.by, "size(attributes) + 1 + taxon_pos AS row_pos", *_MATRIX_ROW_EXPRS
    )


def _value_columns(tables: ReportTables) -> list[str]:
    return ["survey", "survey_pos", "value"] if tables.placed else ["survey", "value"]


def _header_values(tables: ReportTables) -> DataFrame:
    return tables.header.selectExpr(
        *tables.by, *_HEADER_ROW_EXPRS, *_value_columns(tables)
    )


def _matrix_values(tables: ReportTables) -> DataFrame:
    return tables.cells.selectExpr(
        *tables.by, *_MATRIX_ROW_EXPRS, *_value_columns(tables)
    )


def _all_rows_and_values(tables: ReportTables) -> tuple[DataFrame, DataFrame]:
    return (
        _header_rows(tables).union(_matrix_rows(tables)),
        _header_values(tables).union(_matrix_values(tables)),
    )


def _non_empty_fields(
    tables: ReportTables, rows: DataFrame, values: DataFrame
) -> DataFrame:
    fields = values.where("value != ''").join(rows, [*tables.by, *_ROW_KEY])
    return (
        fields if tables.placed else fields.join(tables.surveys, [*tables.by, "survey"])
    )


def _page_and_slot(page_width: int | None) -> dict[str, Column]:
    """Derive ``page`` and ``slot`` from ``survey_pos``. Null maps to page 0 with a null slot."""
    if page_width is None:
        return {"page": F.expr("0L"), "slot": F.expr("int(survey_pos)")}
    if page_width < 1:
        raise ValueError(f"A page must hold at least one survey, not {page_width}")
    return {
        "page": F.expr(f"coalesce((survey_pos - 1) div {page_width}, 0)"),
        "slot": F.expr(f"int((survey_pos - 1) % {page_width} + 1)"),
    }


def _page_end_markers(tables: ReportTables, rows: DataFrame) -> DataFrame:
    """Build sentinel fields after the last row: one per survey, plus one per report for page 0."""
    by = tables.by
    positions = tables.surveys.select(*by, "survey_pos").union(
        _get_reports(tables).selectExpr(*by, "NULL AS survey_pos")
    )
    end_rows = rows.groupBy(*by).agg(F.expr("max(row_pos) + 1 AS row_pos"))
    return (
        positions.join(end_rows, by)
        if by
        else positions.withColumn("row_pos", end_rows.scalar())
    )


def _build_grid(
    tables: ReportTables, rows: DataFrame, values: DataFrame, page_width: int | None
) -> DataFrame:
    return _assemble_pages(
        tables, rows, _non_empty_fields(tables, rows, values), page_width
    )


def _assemble_pages(
    tables: ReportTables, rows: DataFrame, fields: DataFrame, page_width: int | None
) -> DataFrame:
    """Aggregate fields by page and row, then fill the gap above each row with blank rows.

    The sentinel row of end markers provides the page's width and generates its trailing blank rows.
    It has no match in ``rows``, so the final join drops it. The size of each collected array is
    bounded by the page width.
    """
    page_key = [*tables.by, "page"]
    end_markers = _page_end_markers(tables, rows)
    row_window = Window.partitionBy(*page_key).orderBy("row_pos")
    page_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        fields.select(*end_markers.columns, "value")
        .unionByName(end_markers, allowMissingColumns=True)
        .withColumns(_page_and_slot(page_width))
        .repartition(get_target_parallelism(rows.sparkSession), *page_key)
        .groupBy(*page_key, "row_pos")
        .agg(
            F.expr("sort_array(collect_list(struct(slot, value))) AS entries"),
            F.expr("count(slot) AS n_fields"),
        )
        .withColumns(
            {
                "n_surveys": F.max("n_fields").over(page_window),
                "row_above": F.lag("row_pos", 1, 0).over(row_window),
            }
        )
        .withColumnRenamed("row_pos", "filled_row")
        .withColumn("row_pos", F.expr("explode(sequence(row_above + 1, filled_row))"))
        .withColumn("entries", F.expr("if(row_pos = filled_row, entries, array())"))
        .join(rows, [*tables.by, "row_pos"])
        .select(*tables.by, *GRID_COLUMNS)
    )
