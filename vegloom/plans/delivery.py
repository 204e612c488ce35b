"""Publish a report for delivery, with a table of contents and a manifest for integrity checks.

    edition/sheets/page=<n>/...    the pages
    edition/contents               the file and spreadsheet column of every survey
    edition/manifest               every file with its surveys, size and SHA-256

The manifest is built from the written files before the edition is published, so an export with a
missing page never becomes current. File paths are relative to ``sheets``, so copies can be verified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.folders import Folder
from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div
from vegloom.operators.filters import Tokens
from vegloom.operators.grid import PAGE_WIDTH, assemble_report
from vegloom.plans.report import Sink, selected_tables
from vegloom.sources.checksums import compute_file_checksums, find_checksum_mismatches
from vegloom.sources.publishing import NotPublishedError, VersionedOutput, publishing
from vegloom.sources.sheets import get_sheets_path, write_sheets
from vegloom.sources.tables import write_table
from vegloom.sources.workbooks import column_letters

_MAX_REPORTED_ERRORS = 5


class CorruptEditionError(OSError):
    """Raised when an edition has missing, unexpected or modified files."""


def deliver_report(
    observations: DataFrame,
    folder: str,
    surveys: Tokens = None,
    observers: Tokens = None,
    dates: Tokens = None,
    page_width: int = PAGE_WIDTH,
    conventions: Conventions = DEFAULT_CONVENTIONS,
    sink: Sink = write_sheets,
) -> DataFrame:
    """Publish the report with its ``contents`` and ``manifest``, and return the manifest.

    Raises ``CorruptEditionError``, and publishes nothing, unless every page has exactly one file.
    """
    spark = observations.sparkSession
    with publishing(spark, folder) as edition:
        tables = selected_tables(observations, surveys, observers, dates, conventions)
        sink(assemble_report(tables, page_width), get_sheets_path(edition))
        page = F.regexp_extract("file", r"^page=(\d+)/", 1).try_cast("long")
        files = stage(
            compute_file_checksums(spark, get_sheets_path(edition)).withColumn(
                "page", page
            )
        )
        positions = _places(tables.surveys, page_width)
        manifest = write_table(
            _expected_pages(positions).join(files, "page", "full"), edition, "manifest"
        )
        _raise_on_errors(_find_page_errors(manifest))
        write_table(
            positions.join(files.select("page", "file"), "page"), edition, "contents"
        )
    return manifest


def find_integrity_errors(spark: SparkSession, edition: str) -> DataFrame:
    """Return ``(file, fault)`` for each mismatch between an edition, or a copy, and its manifest."""
    manifest = Folder(spark, edition) / "manifest"
    if not manifest.exists():
        raise NotPublishedError(f"{edition} has no manifest")
    actual_checksums = compute_file_checksums(spark, get_sheets_path(edition))
    return find_checksum_mismatches(spark.read.parquet(manifest.path), actual_checksums)


def verify_edition(spark: SparkSession, edition: str) -> None:
    """Raise ``CorruptEditionError`` if ``find_integrity_errors`` returns any rows."""
    _raise_on_errors(
        find_integrity_errors(spark, edition).select(
            F.concat_ws(" is ", "file", "fault")
        )
    )


def restore_verified_edition(spark: SparkSession, folder: str, name: str) -> None:
    """Roll back to an earlier edition, first verifying it against its manifest if it has one."""
    edition = Folder(spark, folder) / name
    if (edition / "manifest").exists():
        verify_edition(spark, edition.path)
    VersionedOutput(spark, folder).restore(name)


def _places(surveys: DataFrame, page_width: int) -> DataFrame:
    offset = F.col("survey_pos") - 1
    # Columns A and B hold the row labels.
    column = column_letters(offset % page_width + 3).alias("column")
    page = floor_div(offset, page_width).alias("page")
    return surveys.select("survey", "survey_pos", page, column)


def _expected_pages(positions: DataFrame) -> DataFrame:
    """Return one row per expected page. Page 0 is expected even if the report has no surveys."""
    first_page = positions.sparkSession.range(0, 1, numPartitions=1).toDF("page")
    return (
        positions.unionByName(first_page, allowMissingColumns=True)
        .groupBy("page")
        .agg(
            F.count("survey").alias("n_surveys"),
            F.min_by("survey", "survey_pos").alias("first_survey"),
            F.max_by("survey", "survey_pos").alias("last_survey"),
        )
    )


def _find_page_errors(manifest: DataFrame) -> DataFrame:
    """Report pages with the wrong file count, ignoring non-page files such as a sink's index."""
    return (
        manifest.dropna(subset="page")
        .groupBy("page", F.isnotnull("n_surveys").cast("int").alias("due"))
        .agg(F.count("file").alias("stored"))
        .where("stored != due")
        .select(
            F.format_string("page %s has %d files, not %d", "page", "stored", "due")
        )
    )


def _raise_on_errors(errors: DataFrame) -> None:
    if error_rows := errors.take(_MAX_REPORTED_ERRORS):
        raise CorruptEditionError("; ".join(message for (message,) in error_rows))
