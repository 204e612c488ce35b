"""Change-tracking jobs over a table directory. Output goes to ``folder`` or a scratch path."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.changes import staleness
from vegloom.changes.log import split_by_arrival
from vegloom.distributed.staging import new_scratch_path, scratch_scope, stage
from vegloom.plans.revisions import publish_revision
from vegloom.sources.publishing import publish_table
from vegloom.sources.tables import load_observations, load_table


def stale_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the saved reports that need to be re-exported after source changes."""
    return staleness.stale_reports(
        load_observations(spark, sf_dir),
        _load_changes(spark, sf_dir),
        load_table(spark, sf_dir, "export_requests"),
    )


def _load_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "observation_changes")
