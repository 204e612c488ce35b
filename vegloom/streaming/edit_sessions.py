"""Sessionize the edit stream by editor."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vegloom.changes.log import is_delete
from vegloom.distributed.staging import stage
from vegloom.functions.values import floor_div
from vegloom.schema import OBSERVATION_CHANGES_SCHEMA
from vegloom.sources.batches import KeyedTable
from vegloom.streaming.job import StreamQuerySpec, StreamJob

_SESSION_KEY = ["editor_id", "started_at"]
_SLOT_KEY = ["slot", "editor_id"]
_SPAN_SCHEMA = (
    "started_at timestamp, ended_at timestamp, n_changes bigint, n_deletes bigint"
)


class EditSessionStream(StreamJob):
    """Group edits at most ``gap_minutes`` apart into sessions. Late edits may merge sessions.

    Spark's ``session_window`` would drop late edits and sort all of an editor's rows in one task.
    Instead, time is bucketed into slots the length of the gap. An editor's edits in one slot always
    share a session, so they are pre-aggregated. Each batch then looks up only the stored sessions
    in its own and adjacent slots. Out-of-order and duplicate changes are supported.
    """

    schema = OBSERVATION_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self._gap = gap_minutes * 60_000_000
        slot_ddl = "slot bigint, editor_id bigint"
        self._edits = KeyedTable(
            self.folder / "edits",
            f"change_id bigint, {slot_ddl}, survey string, {_SPAN_SCHEMA}",
            ["change_id"],
        )
        self._surveys = KeyedTable(
            self.folder / "surveys",
            f"{slot_ddl}, survey string",
            [*_SLOT_KEY, "survey"],
            looked_up_by=_SLOT_KEY,
        )
        self._slots = KeyedTable(
            self.folder / "slots", f"{slot_ddl}, started_at timestamp", _SLOT_KEY
        )
        self._sessions = KeyedTable(
            self.folder / "sessions",
            f"editor_id bigint, {_SPAN_SCHEMA}, n_surveys bigint",
            _SESSION_KEY,
            gone="ended_at IS NULL",
        )

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        edits = stream.where(F.isnotnull("editor_id")).select(
            "change_id",
            "editor_id",
            self._slot("changed_at").alias("slot"),
            F.col("numero_releve").alias("survey"),
            *(F.col("changed_at").alias(name) for name in ("started_at", "ended_at")),
            F.lit(1).alias("n_changes"),
            is_delete().cast("int").alias("n_deletes"),
        )
        return {"sessions": StreamQuerySpec(edits, self._merge)}

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _merge(self, batch: DataFrame, version: int) -> None:
        new_edits = self._edits.add_missing(batch, version)
        self._surveys.commit(
            new_edits.select(self._surveys.key).dropna().distinct(), version
        )
        slots = new_edits.groupBy(_SLOT_KEY).agg(*_build_span_merge_aggs())
        lookup_slots = slots.selectExpr(
            "explode(sequence(slot - 1, slot + 1)) AS slot", "editor_id"
        )
        session_keys = self._slots.lookup(lookup_slots, before=version).select(
            _SESSION_KEY
        )
        stored_sessions = self._sessions.lookup(session_keys, before=version)
        is_stored = F.isnull("slot")
        updated_sessions = stage(
            self._chain(slots.unionByName(stored_sessions, allowMissingColumns=True))
            .groupBy("editor_id", "session")
            .agg(
                *_build_span_merge_aggs(),
                F.collect_list(F.when(is_stored, F.col("started_at"))).alias(
                    "old_starts"
                ),
                F.every(is_stored).alias("unchanged"),
            )
            .where("NOT unchanged")
        )
        tombstones = updated_sessions.selectExpr(
            "editor_id", "explode(array_remove(old_starts, started_at)) AS started_at"
        )
        spanned_slots = F.explode(
            F.sequence(self._slot("started_at"), self._slot("ended_at"))
        )
        session_slots = updated_sessions.withColumn("slot", spanned_slots)
        self._slots.commit(session_slots, version)
        updates = self._count_surveys(session_slots, version).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._sessions.commit(updates, version)

    def _slot(self, timestamp_col: str) -> Column:
        return floor_div(F.unix_micros(timestamp_col), self._gap)

    def _chain(self, intervals: DataFrame) -> DataFrame:
        """Assign a per-editor ``session`` number to time intervals, which may overlap or nest."""
        editor_window = Window.partitionBy("editor_id").orderBy("started_at")
        max_previous_end = F.max("ended_at").over(
            editor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_micros = F.unix_micros("started_at") - F.unix_micros(max_previous_end)
        flagged = intervals.withColumn("opens", idle_micros > self._gap)
        return flagged.withColumn("session", F.count_if("opens").over(editor_window))

    def _count_surveys(self, session_slots: DataFrame, version: int) -> DataFrame:
        surveys = self._surveys.lookup(
            session_slots.select(_SLOT_KEY), before=version + 1
        )
        return (
            session_slots.join(surveys, _SLOT_KEY, "left")
            .groupBy(*_SESSION_KEY, "ended_at", "n_changes", "n_deletes")
            .agg(F.count_distinct("survey").alias("n_surveys"))
        )


def _build_span_merge_aggs() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_changes").alias("n_changes"),
        F.sum("n_deletes").alias("n_deletes"),
    ]
