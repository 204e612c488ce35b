"""Republish the report with a change log, rejecting revisions that lose too much data.

A partially loaded source or an incorrect filter produces a well-formed but incomplete report.
Diffing the new version against the current one catches this before it is visible to readers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vegloom.conventions import DEFAULT_CONVENTIONS, Conventions
from vegloom.operators.grid import ReportTables
from vegloom.plans.long_tables import load_long_tables, publish_long_tables
from vegloom.sources.publishing import VersionedOutput, publishing_together
from vegloom.sources.tables import write_table

# Maximum fraction of non-empty fields a revision may remove, per part (header or matrix).
MAX_LOSS_FRACTION = 0.1

# A taxon can have the same name as an attribute, so the join key includes the report part.
_FIELD_KEY = ["part", "survey", "stratum", "label"]


class ExcessiveLossError(ValueError):
    """Raised when a revision removes more of the published report than is allowed."""


def publish_revision(
    observations: DataFrame,
    folder: str,
    max_loss: float = MAX_LOSS_FRACTION,
    conventions: Conventions = DEFAULT_CONVENTIONS,
) -> DataFrame:
    """Publish the long tables and their ``changes`` from the current version, and return the diff.

    ``changes`` is empty for the first version in a folder. If the fraction of non-empty fields
    removed from either the header or the matrix exceeds ``max_loss``, ``ExcessiveLossError`` is
    raised and nothing is published.
    """
    if not 0 <= max_loss <= 1:
        raise ValueError(f"max_loss is a share from 0 to 1, not {max_loss}")
    spark = observations.sparkSession
    old = (
        load_long_tables(spark, folder)
        if VersionedOutput(spark, folder).history()
        else None
    )
    with publishing_together(spark, folder) as version_path:
        new = publish_long_tables(observations, folder, conventions)
        if old is None:
            return write_table(diff_reports(new, new).limit(0), version_path, "changes")
        changes = write_table(diff_reports(old, new), version_path, "changes")
        _check_data_loss(old, changes, max_loss)
    return changes


def diff_reports(old: ReportTables, new: ReportTables) -> DataFrame:
    """Return ``(part, survey, stratum, label, kind, old_value, new_value)`` per differing field.

    ``part`` is ``header`` or ``matrix``; ``kind`` is ``added``, ``removed`` or ``changed``. Empty
    fields are treated as absent. Fields are joined by name rather than position, so moving to
    another row or column is not a change. A heavily reused survey number does not skew the join,
    because each of its rows has a different key.
    """
    old_fields = _get_non_empty_fields(old).withColumnRenamed("value", "old_value")
    new_fields = _get_non_empty_fields(new).withColumnRenamed("value", "new_value")
    change_type = (
        F.when(F.isnull("old_value"), "added")
        .when(F.isnull("new_value"), "removed")
        .otherwise("changed")
    )
    diff = old_fields.join(new_fields, _FIELD_KEY, "full").where(
        "NOT old_value <=> new_value"
    )
    return diff.select(*_FIELD_KEY, change_type.alias("kind"), "old_value", "new_value")


def _get_non_empty_fields(tables: ReportTables) -> DataFrame:
    header = tables.header.selectExpr("'header'", "survey", "''", "attribute", "value")
    matrix = tables.cells.selectExpr("'matrix'", "survey", "stratum", "taxon", "value")
    return header.union(matrix).toDF(*_FIELD_KEY, "value").where("value != ''")


def _check_data_loss(old: ReportTables, changes: DataFrame, max_loss: float) -> None:
    def count_by_part(fields: DataFrame) -> dict[str, int]:
        return dict(sorted(fields.groupBy("part").count().collect()))

    removed_counts = count_by_part(changes.where("kind = 'removed'"))
    old_counts = count_by_part(_get_non_empty_fields(old)) if removed_counts else {}
    for part, n_removed in removed_counts.items():
        if n_removed / old_counts[part] > max_loss:
            raise ExcessiveLossError(
                f"The {part} would lose {n_removed} of its {old_counts[part]} filled fields, "
                f"over the allowed share of {max_loss}"
            )
