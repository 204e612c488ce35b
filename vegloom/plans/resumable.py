"""Resumable export of a report to Parquet pages."""

import math
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.folders import Folder
from vegloom.functions.values import literal_array
from vegloom.operators.grid import (
    PAGE_WIDTH,
    ReportTables,
    assemble_from_entries,
    report_entries,
)
from vegloom.plans.long_tables import load_long_tables, publish_long_tables
from vegloom.sources.publishing import VersionedOutput, publishing_together
from vegloom.sources.sheets import write_report
from vegloom.sources.tables import write_table

# Each step scans the entries snapshot once, so cap the step count and scale the step size instead.
MAX_STEPS = 16
MIN_PAGES_PER_STEP = 1000

_COMPLETE = "_COMPLETE"
_LAYOUT_SCHEMA = "attributes array<string>, page_width int, n_pages bigint"
_ENTRIES_SCHEMA = "survey_pos bigint, row_pos bigint, value string"


class ResumableExport:
    """Export a single report to a folder, checkpointing progress so that it can be resumed.

    ``prepare`` snapshots the report's long tables, so pages written before and after a restart
    are consistent even if the source has changed. ``write_pages`` writes ``pages/page=<n>`` in
    order and adds a marker file to ``progress`` after each step. Pages past the last marker are
    treated as incomplete and overwritten. ``_COMPLETE`` is written after the last page.

    The snapshot stores non-empty fields with their positions, so each step shuffles only the
    entries for its own pages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._frozen = (self._folder / "frozen").path
        self._progress = self._folder / "progress"
        self.pages_path = (self._folder / "pages").path

    @property
    def is_complete(self) -> bool:
        """Whether every page has been written."""
        return (self._folder / _COMPLETE).exists()

    @property
    def pages_done(self) -> int:
        """The number of consecutive pages, starting at page 0, marked as complete."""
        return max(map(int, self._progress.names()), default=0)

    def prepare(
        self,
        observations: DataFrame,
        page_width: int = PAGE_WIDTH,
        conventions: Conventions = DEFAULT_CONVENTIONS,
    ) -> int:
        """Snapshot the report if no snapshot exists yet, and return the page count."""
        if VersionedOutput(self._spark, self._frozen).history():
            return self._layout.n_pages
        with publishing_together(self._spark, self._frozen) as version_path:
            tables = publish_long_tables(observations, self._frozen, conventions)
            n_pages = max(1, math.ceil(tables.surveys.count() / page_width))
            layout = self._spark.range(0, 1, numPartitions=1).select(
                literal_array(tables.attributes).alias("attributes"),
                F.lit(page_width).alias("page_width"),
                F.lit(n_pages).cast("long").alias("n_pages"),
            )
            write_table(layout, version_path, "layout")
            entries = report_entries(tables).select("survey_pos", "row_pos", "value")
            write_table(
                entries.sortWithinPartitions("survey_pos"), version_path, "entries"
            )
        return n_pages

    def write_pages(
        self, stop_at: int | None = None, pages_per_step: int | None = None
    ) -> None:
        """Write the remaining pages, stopping before page ``stop_at`` if it is given."""
        attributes, page_width, n_pages = self._layout
        tables = load_long_tables(self._spark, self._frozen, attributes)
        entries = self._entries(tables)
        stop_page = n_pages if stop_at is None else min(stop_at, n_pages)
        step_size = pages_per_step or max(
            MIN_PAGES_PER_STEP, math.ceil(n_pages / MAX_STEPS)
        )
        for start in range(self.pages_done, stop_page, step_size):
            end = min(start + step_size, stop_page)
            step_filter = F.col("survey_pos").between(
                start * page_width + 1, end * page_width
            )
            step_tables = replace(tables, surveys=tables.surveys.where(step_filter))
            pages = assemble_from_entries(
                step_tables, entries.where(step_filter), page_width
            )
            step_pages = pages.where(F.col("page") >= start)
            write_report(step_pages, self.pages_path, "parquet", keep_other_pages=True)
            self._progress.mark(str(end))
        if self.pages_done == n_pages:
            self._folder.mark(_COMPLETE)

    def page_summary(self) -> DataFrame:
        """Return each written page's first and last survey, size and non-empty cell count."""
        n_attributes = len(self._layout.attributes)
        # The first attribute row holds the survey numbers. An empty number has no entry.
        survey_numbers = F.when(F.col("row_pos") == 1, F.map_from_entries("entries"))
        boundary_positions = {
            "first_survey": F.lit(1),
            "last_survey": F.col("n_surveys").cast("int"),
        }
        default_number = F.when(F.col("n_surveys") > 0, "")
        is_matrix_row = F.col("row_pos") > n_attributes
        return (
            self._spark.read.parquet(self.pages_path)
            .groupBy(F.col("page").cast("long").alias("page"))
            .agg(
                *(
                    F.max(
                        F.coalesce(
                            F.try_element_at(survey_numbers, pos), default_number
                        )
                    ).alias(name)
                    for name, pos in boundary_positions.items()
                ),
                F.max("n_surveys").alias("n_surveys"),
                F.count("*").alias("n_rows"),
                F.sum(F.when(is_matrix_row, F.size("entries")).otherwise(0)).alias(
                    "n_filled"
                ),
            )
        )

    def _entries(self, tables: ReportTables) -> DataFrame:
        """Read the entries from the snapshot, or derive them if it contains only long tables."""
        entries_dir = (
            Folder(self._spark, VersionedOutput(self._spark, self._frozen).current())
            / "entries"
        )
        if entries_dir.exists():
            return self._spark.read.schema(_ENTRIES_SCHEMA).parquet(entries_dir.path)
        return report_entries(tables)

    @cached_property
    def _layout(self) -> Row:
        version_path = VersionedOutput(self._spark, self._frozen).current()
        return (
            self._spark.read.schema(_LAYOUT_SCHEMA)
            .parquet(f"{version_path}/layout")
            .first()
        )


def export_pages(
    observations: DataFrame, folder: str, page_width: int = PAGE_WIDTH
) -> DataFrame:
    """Start or resume the export in ``folder``, and return the page summary."""
    export = ResumableExport(observations.sparkSession, folder)
    export.prepare(observations, page_width)
    export.write_pages()
    return export.page_summary()
