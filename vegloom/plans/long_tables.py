"""Publish and load the report as four queryable long-format tables with no width limit."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.distributed.staging import run_concurrently
from vegloom.operators.grid import ReportTables, report_tables
from vegloom.schema import ATTRIBUTE_COLUMNS
from vegloom.sources.publishing import VersionedOutput, publishing
from vegloom.sources.tables import prepare_observations, write_table

# DDL schema of each published table.
LONG_TABLE_SCHEMAS = {
    "surveys": "survey string, survey_pos bigint",
    "header": "survey string, attribute_pos bigint, attribute string, value string",
    "taxa": "stratum string, taxon string, taxon_pos bigint",
    "cells": "survey string, stratum string, taxon string, value string",
}


def publish_long_tables(
    observations: DataFrame, folder: str, conventions: Conventions = DEFAULT_CONVENTIONS
) -> ReportTables:
    """Atomically publish the four tables, replacing earlier ones, and return the stored tables."""
    validated = prepare_observations(observations, attributes=conventions.attributes)
    with publishing(observations.sparkSession, folder) as edition:
        tables = report_tables(validated, conventions=conventions)
        write_tasks = (
            partial(write_table, getattr(tables, name), edition, name)
            for name in LONG_TABLE_SCHEMAS
        )
        stored_tables = run_concurrently(observations.sparkSession, *write_tasks)
    return ReportTables(
        tables.attributes, **dict(zip(LONG_TABLE_SCHEMAS, stored_tables))
    )


def load_long_tables(
    spark: SparkSession, folder: str, attributes: Sequence[str] = ATTRIBUTE_COLUMNS
) -> ReportTables:
    """Load the current edition's tables. ``attributes`` lists the attribute columns of their source."""
    edition = VersionedOutput(spark, folder).current()
    stored_tables = {
        name: spark.read.schema(schema).parquet(f"{edition}/{name}")
        for name, schema in LONG_TABLE_SCHEMAS.items()
    }
    return ReportTables(attributes, **stored_tables)
