"""Read, validate and write observations and related tables using Spark data sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.staging import stage
from vegloom.functions.values import any_of
from vegloom.schema import REQUIRED_COLUMNS, SOURCE_COLUMNS


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing required columns: {', '.join(missing)}")
        self.missing = tuple(missing)


class AmbiguousOrderError(ValueError):
    """Raised when the sort columns have ties or nulls, which could make output nondeterministic."""


def count_ties_and_nulls(table: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return one row counting rows with a duplicate sort key and rows with a null in that key."""
    has_null = any_of(F.isnull(name) for name in order_by)
    key_counts_df = table.groupBy(*order_by).agg(F.count("*").alias("_rows"))
    conditions = {"n_tied": F.col("_rows") > 1, "n_null": has_null}
    totals = {
        name: F.sum(F.when(condition, F.col("_rows")))
        for name, condition in conditions.items()
    }
    return key_counts_df.agg(
        *(F.coalesce(total, F.lit(0)).alias(name) for name, total in totals.items())
    )


def require_columns(
    table: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the table, or raise an error listing all missing columns. Only checks the schema."""
    existing_columns = set(table.columns)
    if missing := [name for name in columns if name not in existing_columns]:
        raise MissingColumnsError(missing)
    return table


def prepare_observations(
    table: DataFrame, order_by: Sequence[str] = (), attributes: Sequence[str] = ()
) -> DataFrame:
    """Validate a table and select ``src_seq``, the source columns and any extra ``attributes``.

    ``src_seq`` determines a report's column order and which record is kept during deduplication.
    If the source has no such column, pass sort columns as ``order_by`` to derive it. Raises
    ``AmbiguousOrderError`` if those columns contain ties or nulls.
    """
    require_columns(table, [*REQUIRED_COLUMNS, *(order_by or ["src_seq"])])
    existing_columns = set(table.columns)
    output_columns = [
        name
        for name in dict.fromkeys([*SOURCE_COLUMNS, *attributes])
        if name in existing_columns
    ]
    if order_by:
        staged_df = stage(table.select(*dict.fromkeys([*order_by, *output_columns])))
        n_tied, n_null = count_ties_and_nulls(staged_df, order_by).first()
        if n_tied or n_null:
            raise AmbiguousOrderError(
                f"Cannot order by {', '.join(order_by)}: {n_tied} rows tie and {n_null} have a null"
            )
        numbered_df = add_row_numbers(staged_df, "_position", order_by)
        return numbered_df.select(
            numbered_df["_position"].alias("src_seq"), *output_columns
        )
    return table.select("src_seq", *output_columns)


def read_observations(
    spark: SparkSession,
    source_format: str,
    order_by: Sequence[str] = (),
    attributes: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Read observations from a Spark data source, using the schema that the source provides."""
    source_df = spark.read.format(source_format).options(**options).load()
    return prepare_observations(source_df, order_by, attributes)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the observations table in ``data_dir``."""
    return prepare_observations(load_table(spark, data_dir, "observations"))


def write_table(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet to ``<folder>/<name>`` and return it read back from storage.

    Fails if the path already exists. Jobs replace their output by publishing a new version.
    """
    path = f"{folder}/{name}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
