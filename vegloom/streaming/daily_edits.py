"""Aggregate the edit stream by day and operation for monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div
from vegloom.schema import OBSERVATION_CHANGES_SCHEMA
from vegloom.sources.batches import KeyedTable
from vegloom.streaming.job import StreamQuerySpec, StreamJob

# Durations in microseconds.
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

# Maps each output column to the id column whose distinct values it counts.
_COUNT_SOURCE_COLUMNS = {
    "n_changes": "change_id",
    "n_rows": "src_seq",
    "n_editors": "editor_id",
}


class DailyEditCountStream(StreamJob):
    """Maintain exact counts of changes, edited rows and editors per UTC day and operation.

    Changes received more than ``max_delay_hours`` after their event time go to a late-data table
    instead. Lateness depends only on ``changed_at`` and ``received_at``, not on batch boundaries or
    delivery order. The ids already counted for each day are stored to deduplicate redeliveries.
    """

    schema = OBSERVATION_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, max_delay_hours: int = 168):
        super().__init__(spark, folder)
        self._max_delay = max_delay_hours * _MICROS_PER_HOUR
        self._late = KeyedTable(
            self.folder / "late", OBSERVATION_CHANGES_SCHEMA.toDDL(), ["change_id"]
        )
        self._counted = KeyedTable(
            self.folder / "counted",
            "edit_day date, op string, kind string, id bigint, delay bigint",
            ["edit_day", "op", "kind", "id"],
        )
        self._days = KeyedTable(
            self.folder / "days",
            "edit_day date, op string, n_changes bigint, n_rows bigint, n_editors bigint, "
            "max_delay_s bigint",
            ["edit_day", "op"],
        )

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
        day = F.date_from_unix_date(
            floor_div(F.unix_micros("changed_at"), _MICROS_PER_DAY).cast("int")
        )
        return {
            "days": StreamQuerySpec(
                stream.withColumns({"delay": delay, "edit_day": day}), self._count
            )
        }

    def late_changes(self) -> DataFrame:
        """Return the deduplicated late changes that were excluded from the counts."""
        return self._late.read()

    def result(self) -> DataFrame:
        return self._days.read()

    def _count(self, batch: DataFrame, version: int) -> None:
        changes = stage(batch, self.spark)
        is_late = F.col("delay") > self._max_delay
        self._late.add_missing(changes.where(is_late), version)
        ids = changes.where(~is_late).unpivot(
            ["edit_day", "op", "delay"],
            list(_COUNT_SOURCE_COLUMNS.values()),
            "kind",
            "id",
        )
        increments = self._counted.add_missing(
            ids.where(F.isnotnull("id")), version
        ).select(
            *self._days.key,
            *(
                (F.col("kind") == id_col).cast("long").alias(name)
                for name, id_col in _COUNT_SOURCE_COLUMNS.items()
            ),
            floor_div(F.col("delay"), _MICROS_PER_SECOND).alias("max_delay_s"),
        )
        aggs = {name: F.sum(name) for name in _COUNT_SOURCE_COLUMNS} | {
            "max_delay_s": F.max("max_delay_s")
        }
        self._days.accumulate(increments, aggs, version)
