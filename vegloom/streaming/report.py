"""Streaming jobs that incrementally maintain the report, its matrix and its header."""

from pyspark.sql import DataFrame, SparkSession

from vegloom.changes.header import EditedHeader, StoredHeader
from vegloom.changes.matrix import StoredMatrix
from vegloom.changes.report import StoredReport
from vegloom.distributed.staging import stage
from vegloom.operators.grid import report_entries
from vegloom.operators.header import select_attributes
from vegloom.operators.records import RECORD_COLUMN_MAPPING
from vegloom.schema import OBSERVATION_CHANGES_SCHEMA, OBSERVATIONS_SCHEMA
from vegloom.streaming.job import StreamQuerySpec, StreamJob


class CellStream(StreamJob):
    """Maintain the vegetation matrix from a stream of source edits, with no lateness limit."""

    schema = OBSERVATION_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self._matrix = StoredMatrix(spark, folder)
        self._matrix.load(initial)

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        edits = stream.select(
            "change_id", "op", "changed_at", "src_seq", *RECORD_COLUMN_MAPPING
        )
        return {"cells": StreamQuerySpec(edits, self._refresh)}

    def result(self) -> DataFrame:
        return self._matrix.read()

    def _refresh(self, batch: DataFrame, version: int) -> None:
        self._matrix.refresh(stage(batch, self.spark), version)


class HeaderStream(StreamJob):
    """Maintain the header, with all attributes of every survey, from a stream of observations.

    Each batch looks up only the values it contains. Stored text is read and rewritten only if a
    value is new or occurs earlier in the source than previously recorded.
    """

    schema = OBSERVATIONS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.header = StoredHeader(spark, folder)

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        return {"header": StreamQuerySpec(select_attributes(stream), self.header.add)}

    def result(self) -> DataFrame:
        return self.header.read()


class SummaryStream(StreamJob):
    """Maintain the site summary table from a stream of source edits.

    A value is removed once no source row contains it.
    """

    schema = OBSERVATION_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self._edited = EditedHeader(spark, folder)
        self._edited.load(initial)

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        edits = select_attributes(stream, by=["change_id", "op", "changed_at"])
        return {"summary": StreamQuerySpec(edits, self._edited.refresh)}

    def result(self) -> DataFrame:
        return self._edited.header.summary()


class ReportStream(StreamJob):
    """Maintain the full report from a stream of source edits. Supports export while running."""

    schema = OBSERVATION_CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame):
        super().__init__(spark, folder)
        self.report = StoredReport(spark, folder)
        self.report.load(initial)

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        return {"report": StreamQuerySpec(stream, self.report.refresh)}

    def result(self) -> DataFrame:
        return report_entries(self.report.tables())
