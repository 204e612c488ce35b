"""Read and write report pages: one partition directory per page, with a UTF-8 CSV or Parquet file.

A CSV sheet has no header or index. Each line holds the stratum, the label and one field per survey.
Sheets vary in width, so their lines are built with column expressions and written as text.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path
from tempfile import TemporaryDirectory

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vegloom.distributed.folders import Folder
from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage, stage_large_rows
from vegloom.functions.csv_text import (
    drop_leading_fields,
    extract_leading_field,
    quote_field,
    split_raw_fields,
    split_fields,
    split_records,
    unquote_field,
)
from vegloom.sources.publishing import VersionedOutput

ROW_COLUMNS = ("row_pos", "stratum", "label", "n_surveys", "entries")
CELL_SEPARATOR = "|"

_BLANK_LINE_PATTERN = r'^(?:"")?(?:,(?:"")?)*+\z'
_LABELS_ONLY_PATTERN = r"^[^,]*+,[^,]*+,*+\z"
_MAX_INVALID_SHEETS_REPORTED = 5
# Number of parsed sheets that a task decodes per batch.
_MAX_CONCURRENT_SHEETS = 4

_SHEET_FILE_NAME = "part-00000.csv"
# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# On mounted file systems, Hadoop would otherwise write a checksum file next to each sheet and then
# fail to read any sheet that has been edited manually.
NO_CHECKSUM_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class InvalidSheetError(ValueError):
    """Raised when a file is not a valid report sheet."""


def get_sheets_path(edition: str) -> str:
    """Return the path of the report pages within an output version."""
    return f"{edition}/sheets"


def resolve_sheets_path(spark: SparkSession, path: str) -> str:
    """Return the current version's sheets path if ``path`` is a versioned output, else ``path``."""
    output = VersionedOutput(spark, path)
    return get_sheets_path(output.current()) if output.history() else path


def raise_on_invalid_files(invalid_df: DataFrame, reason: str) -> None:
    """Raise ``InvalidSheetError`` with a sample of ``file`` values if the DataFrame has rows."""
    if (
        sample_rows := invalid_df.select("file")
        .distinct()
        .take(_MAX_INVALID_SHEETS_REPORTED)
    ):
        raise InvalidSheetError(
            f"{reason} in: {', '.join(row.file for row in sample_rows)}"
        )


def get_sheet_key_columns(grid: DataFrame) -> list[str]:
    """Return the columns that identify a sheet in the grid, such as a report key and ``page``."""
    return [name for name in grid.columns if name not in ROW_COLUMNS]


def sort_by_sheet(grid: DataFrame) -> DataFrame:
    """Partition by sheet and sort each sheet's rows. A newly assembled grid needs no shuffle."""
    key_columns = get_sheet_key_columns(grid)
    partitioned_df = grid.repartition(
        get_target_parallelism(grid.sparkSession), *key_columns
    )
    return partitioned_df.sortWithinPartitions(*key_columns, "row_pos")


def write_report(
    grid: DataFrame, path: str, file_format: str = "csv", keep_other_pages: bool = False
) -> None:
    """Write each page of a grid as one file, in row order, to a ``path`` that must not exist yet.

    The output is partitioned by ``get_sheet_key_columns``. With ``keep_other_pages``, the path may
    already contain a partial report, and only the pages present in the grid are overwritten.
    """
    key_columns = get_sheet_key_columns(grid)
    sorted_df = sort_by_sheet(grid)
    if file_format == "csv":
        mounted_path = Folder(grid.sparkSession, path).mounted()
        if mounted_path and _has_numbered_reports(grid) and not keep_other_pages:
            _write_from_tasks(sorted_df, mounted_path)
            return
        lines_df = sorted_df.select(*key_columns, _build_csv_line().alias("line"))
        writer = lines_df.write.format("text").options(
            compression="none", **NO_CHECKSUM_FS_OPTIONS
        )
    elif file_format == "parquet":
        writer = sorted_df.write.format("parquet")
    else:
        raise ValueError(f"Pages are written as csv or parquet, not {file_format!r}")
    mode = "overwrite" if keep_other_pages else "errorifexists"
    writer.save(
        path, mode=mode, partitionBy=key_columns, partitionOverwriteMode="dynamic"
    )
    if file_format == "csv":
        Folder(grid.sparkSession, path).rename_text_parts(lambda name: f"{name}.csv")


def write_sheets(grid: DataFrame, path: str) -> DataFrame:
    """Write a grid as CSV sheets and return the rows read back from them."""
    write_report(grid, path)
    return read_report(grid.sparkSession, path, get_sheet_key_columns(grid))


def concat_cells() -> Column:
    """Concatenate a grid row's fields, including blanks, into a ``|``-delimited string."""
    return F.substr(
        _render_fields(CELL_SEPARATOR, lambda value: value), F.lit(2)
    ).alias("cells")


def read_report(
    spark: SparkSession, path: str, sheet: Sequence[str] = ("page",)
) -> DataFrame:
    """Read CSV sheets as ``(*sheet, row_pos, stratum, label, cells)``."""
    raw_cells = F.col("rest")
    cells = F.when(
        raw_cells.contains('"'), F.array_join(split_fields(raw_cells), CELL_SEPARATOR)
    ).otherwise(F.replace(raw_cells, F.lit(","), F.lit(CELL_SEPARATOR)))
    return (
        _read_lines(spark, path, sheet)
        .withColumn("rest", drop_leading_fields(F.col("line"), 2))
        .select(*sheet, "row_pos", "stratum", "label", cells.alias("cells"))
    )


def read_fields(
    spark: SparkSession, path: str, rows: DataFrame | None = None
) -> DataFrame:
    """Read CSV sheets as ``(page, row_pos, stratum, label, slot, value)``, with 1-based slots.

    Blank fields are dropped, except in the first row, which holds the survey numbers. A row with
    only blank fields gets a null slot. If ``rows`` is given as ``(page, row_pos)``, only those
    lines are parsed.
    """
    lines_df = _read_lines(spark, path, ["page"])
    if rows is not None:
        page_lines_df = lines_df.join(
            stage(rows.select("page").distinct()), "page", "left_semi"
        )
        lines_df = page_lines_df.join(rows, ["page", "row_pos"], "left_semi")
    indexed_fields = F.transform(
        split_raw_fields(F.col("line")),
        lambda field, index: F.struct((index - 1).alias("slot"), field.alias("field")),
    )

    def should_keep(entry: Column) -> Column:
        return (entry["slot"] > 0) & (
            (F.col("row_pos") == 1) | ~entry["field"].isin("", '""')
        )

    id_columns = ["page", "row_pos", "stratum", "label"]
    return (
        lines_df.withColumn(
            "line", F.expr("if(row_pos = 1, line, trim(TRAILING ',' FROM line))")
        )
        .select(*id_columns, F.inline_outer(F.filter(indexed_fields, should_keep)))
        .select(*id_columns, "slot", unquote_field(F.col("field")).alias("value"))
    )


def reimport_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Unpivot archived sheets of any width into ``(survey, stratum, taxon, value, protocols)``.

    ``path`` is searched recursively. If it is a versioned output, only the current version is read.
    The files are scanned once, and only their non-empty matrix lines are staged. Each sheet
    contains its own survey numbers, so it is unpivoted without a shuffle.
    Raises ``InvalidSheetError`` if a sheet lacks the blank line or the survey number row above it.
    """
    path = resolve_sheets_path(spark, path)
    records = F.col("records")
    blank_line_pos = F.col("blank_at")

    def get_attribute_row(label: str) -> Column:
        header_rows = F.slice(records, 1, blank_line_pos)
        return split_fields(
            F.get(
                F.filter(
                    header_rows, lambda row: extract_leading_field(row, 1) == label
                ),
                0,
            )
        )

    is_blank = F.transform(records, lambda record: record.rlike(_BLANK_LINE_PATTERN))
    matrix_lines = F.slice(records, blank_line_pos + 1, F.size(records))
    non_empty_lines = F.filter(
        matrix_lines, lambda record: ~record.rlike(_LABELS_ONLY_PATTERN)
    )
    is_invalid = F.isnull("surveys")
    metrics = Observation()
    sheets_df = stage_large_rows(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .select("_metadata.file_path", split_records(F.col("value")).alias("records"))
        .withColumn("blank_at", F.array_position(is_blank, True).cast("int"))
        .select(
            F.col("file_path").alias("file"),
            get_attribute_row("numero_releve").alias("surveys"),
            get_attribute_row("type_releve").alias("protocols"),
            non_empty_lines.alias("lines"),
        )
        .observe(metrics, F.count_if(is_invalid).alias("n_invalid")),
        _MAX_CONCURRENT_SHEETS,
    )
    # Invalid sheets were counted during staging, so the limit skips this scan if there are none.
    invalid_df = sheets_df.where(is_invalid).limit(metrics.get["n_invalid"])
    raise_on_invalid_files(invalid_df, "No numero_releve row above a blank line")

    line, index = F.col("line"), F.col("index")
    return (
        sheets_df.select("surveys", "protocols", F.explode("lines").alias("line"))
        .select(
            "*",
            F.posexplode(split_raw_fields(F.rtrim(line, F.lit(",")))).alias(
                "index", "field"
            ),
        )
        .where((index >= 2) & ~F.col("field").isin("", '""'))
        .select(
            F.coalesce(F.get("surveys", index), F.lit("")).alias("survey"),
            extract_leading_field(line, 0).alias("stratum"),
            extract_leading_field(line, 1).alias("taxon"),
            unquote_field(F.col("field")).alias("value"),
            F.coalesce(F.get("protocols", index), F.lit("")).alias("protocols"),
        )
    )


def _has_numbered_reports(grid: DataFrame) -> bool:
    """Return whether the grid has a report key and only integer keys (no path escaping needed)."""
    key_schema = grid.select(get_sheet_key_columns(grid)).schema
    has_integer_keys = all(
        isinstance(field.dataType, IntegralType) for field in key_schema
    )
    return has_integer_keys and any(name != "page" for name in key_schema.names)


def _write_from_tasks(rows: DataFrame, root: Path) -> None:
    """Write sheets directly from each task to their final paths on a shared file system mount.

    Many reports produce many small files. With Spark's text writer, the driver would move, list
    and rename each one, and without Hadoop's native library each would spawn ``chmod`` processes.
    """
    key_columns = get_sheet_key_columns(rows)
    path_segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION_VALUE)),
        )
        for name in key_columns
    )
    next_row_pos = F.lead("row_pos").over(
        Window.partitionBy(*key_columns).orderBy("row_pos")
    )
    lines_df = rows.withColumn("is_last", F.isnull(next_row_pos)).select(
        F.concat_ws("/", *path_segments).alias("folder"),
        F.concat(_build_csv_line(), F.lit("\n")).cast("binary").alias("line"),
        "is_last",
    )
    root.mkdir(parents=True)
    with TemporaryDirectory(
        prefix="_drafts-", dir=root, ignore_cleanup_errors=True
    ) as temp_dir:
        # Executors may run as a different user than the driver.
        Path(temp_dir).chmod(root.stat().st_mode)
        lines_df.mapInArrow(
            partial(_store_sheets, root, Path(temp_dir)), "folder string"
        ).collect()
    (root / "_SUCCESS").touch()


def _store_sheets(
    root: Path, drafts: Path, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a task's ``(folder, line, is_last)`` rows into sheet files.

    Each sheet is written to a temporary file in ``drafts`` and renamed after its last line, so
    failed, retried or speculative task attempts never leave a partial or duplicate sheet.
    """
    temp_path = drafts / str(TaskContext.get().taskAttemptId())
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for partition_dir, line, is_last in rows:
        with temp_path.open("wb") as file:
            file.write(line)
            while not is_last:
                _, line, is_last = next(rows)
                file.write(line)
        (root / partition_dir).mkdir(parents=True, exist_ok=True)
        temp_path.replace(root / partition_dir / _SHEET_FILE_NAME)
    yield from ()


def _build_csv_line() -> Column:
    labels = F.concat_ws(
        ",", quote_field(F.col("stratum")), quote_field(F.col("label"))
    )
    return F.concat(labels, _render_fields(",", quote_field))


def _read_lines(spark: SparkSession, path: str, sheet: Sequence[str]) -> DataFrame:
    schema = ", ".join(["value string", *(f"{name} bigint" for name in sheet)])
    files_df = spark.read.schema(schema).text(path, wholetext=True)
    line = F.col("line")
    return files_df.select(
        *sheet, F.posexplode(split_records(F.col("value"))).alias("index", "line")
    ).select(
        *sheet,
        (F.col("index") + 1).cast("long").alias("row_pos"),
        extract_leading_field(line, 0).alias("stratum"),
        extract_leading_field(line, 1).alias("label"),
        line,
    )


def _render_fields(separator: str, format_value: Callable[[Column], Column]) -> Column:
    """Render a row's sparse ``entries`` as one field per survey, each preceded by ``separator``."""

    def repeat_separator(count: Column) -> Column:
        return F.repeat(F.lit(separator), count.cast("int"))

    def get_slot(index: Column) -> Column:
        return F.coalesce(F.get("entries", index)["slot"], F.lit(0))

    def render_entry(entry: Column, index: Column) -> Column:
        return F.concat(
            repeat_separator(entry["slot"] - get_slot(index - 1)),
            format_value(entry["value"]),
        )

    trailing_separators = repeat_separator(
        F.col("n_surveys") - get_slot(F.size("entries") - 1)
    )
    return F.concat(
        F.array_join(F.transform("entries", render_entry), ""), trailing_separators
    )
