"""Test helpers for building small tables and comparing results."""

import csv
import datetime
import io
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vegloom import schema
from vegloom.distributed.staging import SINGLE_TASK_SETTING

# Force small tables onto the large-data code paths: no broadcast joins or single-task execution.
LARGE_DATA_CONF = {
    SINGLE_TASK_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

ABUNDANCE_PROTOCOL = "Relevé phytosociologique"
PRESENCE_PROTOCOL = "Relevé phytocénotique"
SPARSE_LABEL = "+ : Individus peu abondants, recouvrement inférieur à 5% de la surface"
SINGLE_INDIVIDUAL_LABEL = "i : Individu unique"
RARE_LABEL = "r : Individus très rares, recouvrant moins de 1% de la surface"
TREE = "Strate arborée"
SHRUB = "Strate arbustive"
HERB = "Strate herbacée"
UNSTRATIFIED = "Non stratifié"

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
SCHEMAS = {
    "observations": to_arrow_schema(schema.OBSERVATIONS_SCHEMA),
    "observation_changes": to_arrow_schema(schema.OBSERVATION_CHANGES_SCHEMA),
    "extract_files": to_arrow_schema(schema.EXTRACT_FILES_SCHEMA),
    "export_requests": pa.schema(
        {"request_id": _ID, "surveys": _TEXT, "observers": _TEXT, "dates": _TEXT}
    ),
    "taxon_reference": pa.schema(
        {"taxon_id": _ID, "taxon_name": _TEXT, "taxon_rank": _TEXT}
        | {
            "parent_id": _ID,
            "synonym_of": _ID,
            "life_form": _TEXT,
            "watch_status": _TEXT,
        }
        | {"light": _INT, "moisture": _INT, "reaction": _INT}
    ),
    "survey_locations": pa.schema(
        {"location_id": _ID, "numero_releve": _TEXT, "plot_code": _TEXT}
        | {"x_m": _INT, "y_m": _INT, "precision_m": _INT}
    ),
    "habitat_labels": pa.schema(
        {"label_id": _ID, "numero_releve": _TEXT, "habitat_code": _TEXT}
    ),
}


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table; the first column defaults to a 1-based ID and the rest to null."""
    id_column = SCHEMAS[name].names[0]
    rows_with_ids = [
        {id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, SCHEMAS[name])


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from partial rows using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, ddl_schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl_schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every table to ``data_dir`` as Parquet; those not in ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_observation(
    survey, taxon, label=None, stratum=HERB, protocol=ABUNDANCE_PROTOCOL, **overrides
) -> dict:
    """Build an observation row for the given survey and taxon."""
    return {
        "numero_releve": survey,
        "lb_nom": taxon,
        "indice_abondance_dominance": label,
        "strate_vegetation": stratum,
        "type_releve": protocol,
        **overrides,
    }


def make_surveys_df(
    spark: SparkSession, taxa_by_survey: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Create an observations DataFrame from a mapping of survey to taxa."""
    rows = [
        make_observation(survey, taxon, "1")
        for survey, taxa in taxa_by_survey.items()
        for taxon in taxa
    ]
    return table(spark, "observations", rows)


def moment(minutes: float) -> datetime.datetime:
    """Return the UTC timestamp ``minutes`` after the start of 2025."""
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        minutes=minutes
    )


def change(
    seq: int, op: str, minute: float, row: Mapping | None = None, **overrides
) -> dict:
    """Build a change event for a source row, with no arrival delay unless overridden."""
    timestamps = {"changed_at": moment(minute), "received_at": moment(minute)}
    return {**(row or {}), "src_seq": seq, "op": op, **timestamps, **overrides}


def get_published_path(output_dir: Path) -> Path:
    """Return the path of the current published version, resolved without the library."""
    latest_marker = max((output_dir / "_published").glob("[0-9]*"))
    return output_dir / latest_marker.name.partition("-")[2]


def read_sheets(sheets_dir: Path) -> list[list[list[str]]]:
    """Read the rows of each page's sheet, in page order, using Python's CSV reader."""
    page_dirs = sorted(
        sheets_dir.glob("page=*"),
        key=lambda page_dir: int(page_dir.name.removeprefix("page=")),
    )
    return [read_sheet(page_dir) for page_dir in page_dirs]


def read_sheet(sheet_dir: Path) -> list[list[str]]:
    """Read the rows of the single CSV part file in a directory."""
    (csv_path,) = sheet_dir.glob("part-*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file, strict=True))


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a stored table without Spark and return its rows sorted by the first column."""
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    )
    return arrow_table.sort_by(SCHEMAS[name].names[0]).to_pylist()


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows of a result as tuples in a deterministic order."""
    columns = _as_arrow(result).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_order)


def assert_same_result(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    result = _as_arrow(actual)
    assert _get_column_types(result) == _get_column_types(expected)
    assert result.num_rows == expected.num_rows
    float_columns = [
        field.name for field in result.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(result.column_names, key=float_columns.__contains__)
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in result.column_names:
        actual_col, expected_col = result[name], expected[name]
        if name in float_columns:
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif actual_col != expected_col:
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            mismatched_rows = (
                side.slice(mismatch_index, 1).to_pylist() for side in (result, expected)
            )
            raise AssertionError(
                "{} differs: {} is not {}".format(name, *mismatched_rows)
            )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _get_column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in result.schema]


def _order(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float | None)]
    return [(type(value).__name__, value) for value in exact_values], repr(row)
