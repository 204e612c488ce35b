"""Export job entry points. Each writes to a scratch path if no output ``folder`` is given."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path
from vegloom.operators.grid import report_entries
from vegloom.plans.batch import export_requested_reports
from vegloom.plans.delivery import deliver_report
from vegloom.plans.extracts import export_extract_reports, ingest_extracts
from vegloom.plans.long_tables import publish_long_tables
from vegloom.plans.numeric_matrix import export_numeric_matrix
from vegloom.plans.release import release_occurrences
from vegloom.plans.resumable import ResumableExport, export_pages
from vegloom.sources.tables import load_observations, load_table


def report_delivery(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the report with a table of contents, and return each page's surveys and checksum."""
    folder = folder or new_scratch_path(spark, "delivery")
    return deliver_report(load_observations(spark, sf_dir), folder).drop("file")


def batch_report_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export a report for each saved request, and return the manifest."""
    folder = folder or new_scratch_path(spark, "requested-reports")
    return export_requested_reports(
        load_observations(spark, sf_dir),
        load_table(spark, sf_dir, "export_requests"),
        folder,
    )


def resumable_report_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export Parquet pages, stopping halfway and then resuming, and return the page summary."""
    folder = folder or new_scratch_path(spark, "pages")
    observations = load_observations(spark, sf_dir)
    first_run = ResumableExport(spark, folder)
    first_run.write_pages(stop_at=first_run.prepare(observations) // 2)
    return export_pages(observations, folder)


def long_tables_publish(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the report as long-format tables, and return their non-empty fields."""
    folder = folder or new_scratch_path(spark, "long-tables")
    return report_entries(publish_long_tables(load_observations(spark, sf_dir), folder))


def numeric_matrix_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the sparse numeric survey-by-taxon matrix with its row and column indexes."""
    folder = folder or new_scratch_path(spark, "matrix")
    return export_numeric_matrix(load_observations(spark, sf_dir), folder)


def extract_ingest(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all extracts into one typed table, quarantining invalid lines."""
    folder = folder or new_scratch_path(spark, "ingest")
    return ingest_extracts(load_table(spark, sf_dir, "extract_files"), folder)


def extract_report_export(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export a separate report for each accepted extract."""
    folder = folder or new_scratch_path(spark, "extract-reports")
    extract_files = load_table(spark, sf_dir, "extract_files")
    return export_extract_reports(extract_files, folder)


def public_occurrence_release(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish all plant records, generalising coordinates that would expose a protected taxon."""
    return release_occurrences(
        load_observations(spark, sf_dir),
        load_table(spark, sf_dir, "taxon_reference"),
        load_table(spark, sf_dir, "survey_locations"),
        folder or new_scratch_path(spark, "release"),
    )
