"""Entry points that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.distributed.staging import new_scratch_path
from vegloom.quality import attributes, cells, ordering, survey_numbers, validation
from vegloom.sources.tables import load_observations, load_table


def abundance_recode_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit abundance recoding, flagging labels that the export maps to invalid codes."""
    return cells.abundance_recode_audit(load_observations(spark, sf_dir))


def cell_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the cells where keep-first deduplication drops a later, conflicting cover code."""
    return cells.cell_conflicts(load_observations(spark, sf_dir))


def report_row_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each source row by its outcome in the matrix, to reconcile row counts."""
    return cells.report_row_accounting(load_observations(spark, sf_dir))


def stratum_cover_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each layer's declared cover with the cover derived from its plant records."""
    return cells.stratum_cover_check(load_observations(spark, sf_dir))


def header_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the attributes that conflict within a survey, with their most frequent value."""
    return attributes.header_conflicts(load_observations(spark, sf_dir))


def attribute_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how many surveys have each attribute populated, by year."""
    return attributes.attribute_completeness(load_observations(spark, sf_dir))


def observation_validation(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Split the observations into clean and quarantine tables, and return the rule violations."""
    folder = folder or new_scratch_path(spark, "validation")
    observations = load_table(spark, sf_dir, "observations")
    return validation.validate_observations(observations, folder)


def record_id_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing, malformed, duplicate and conflicting record IDs."""
    return validation.record_id_audit(load_observations(spark, sf_dir))


def duplicate_surveys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find surveys that were entered more than once under different survey numbers."""
    return survey_numbers.duplicate_surveys(load_observations(spark, sf_dir))


def reused_number_visits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split reused survey numbers into the field visits that the report would merge."""
    return survey_numbers.reused_number_visits(load_observations(spark, sf_dir))


def source_order_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check four candidate sort keys for ties, nulls and non-deterministic cells."""
    candidates = [
        ["src_seq"],
        ["unique_id_sinp"],
        ["date_min"],
        ["date_min", "unique_id_sinp"],
    ]
    return ordering.check_sort_keys(load_observations(spark, sf_dir), candidates)
