"""Ingestion and export jobs for the CSV extracts submitted by field teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.staging import run_concurrently, stage
from vegloom.operators.grid import assemble_report, report_tables
from vegloom.schema import SOURCE_COLUMNS
from vegloom.sources.extracts import extract_headers, parse_extracts
from vegloom.sources.publishing import publishing
from vegloom.sources.sheets import concat_cells, get_sheets_path, write_report
from vegloom.sources.tables import write_table


def ingest_extracts(files: DataFrame, folder: str) -> DataFrame:
    """Publish extracts as the ``observations`` table and return the status of every line.

    Invalid lines are written to ``quarantine`` with their raw text and the rejection reason. A
    rerun replaces both tables atomically.
    """
    is_ok = F.col("status") == "ok"
    with publishing(files.sparkSession, folder) as edition:
        lines = stage(
            parse_extracts(files).withColumn("line", F.when(~is_ok, F.col("line")))
        )
        invalid_lines = lines.where(~is_ok).select(
            "file_id", "line_no", "line", "status"
        )
        valid_lines, quarantine = run_concurrently(
            files.sparkSession,
            lambda: write_table(
                lines.where(is_ok).drop("line", "status"), edition, "observations"
            ),
            lambda: write_table(invalid_lines, edition, "quarantine"),
        )
    return (
        valid_lines.withColumn("status", F.lit("ok"))
        .unionByName(quarantine, allowMissingColumns=True)
        .select("file_id", "line_no", "status", *SOURCE_COLUMNS)
    )


def export_extract_reports(files: DataFrame, folder: str) -> DataFrame:
    """Publish an unpaginated report per accepted file as ``sheets/file_id=<id>``; return the rows.

    A report includes only the attributes in its file's header, and line numbers are used as
    ``src_seq``. Rejected files are listed with their missing columns in the ``refused`` table.
    The rows of all reports are also written to the ``rows`` table.
    """
    with publishing(files.sparkSession, folder) as edition:
        headers = stage(extract_headers(files))
        rejected_files = headers.where(~F.col("accepted")).select(
            "file_id", "missing_required"
        )
        write_table(rejected_files, edition, "refused")

        lines = stage(parse_extracts(files).drop("line", "unique_id_sinp"))
        valid_lines = lines.where(F.col("status") == "ok").withColumnRenamed(
            "line_no", "src_seq"
        )
        tables = report_tables(
            valid_lines, headers.where("accepted").select("file_id", "attributes")
        )
        report_rows = write_table(
            assemble_report(tables, page_width=None).drop("page"), edition, "rows"
        )
        write_report(report_rows, get_sheets_path(edition))
    return report_rows.select(
        "file_id", "row_pos", "stratum", "label", concat_cells(), "n_surveys"
    )
