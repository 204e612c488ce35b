"""Track the first records of protected and invasive plants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.operators.surveys import survey_points
from vegloom.schema import OBSERVATIONS_SCHEMA
from vegloom.sources.batches import KeyedTable
from vegloom.streaming.job import StreamQuerySpec, StreamJob
from vegloom.taxonomy.checklist import deduplicate_by_name

_OCCURRENCE_KEY = ["survey", "taxon"]
_FIRST_RECORD_COLUMNS = ["first_date", "first_seq", "first_survey", "watch_status"]


class WatchlistStream(StreamJob):
    """Maintain the earliest dated record and survey count per watchlist taxon and 10 km square.

    The checklist and locations are static and are read when the job is created. Surveys already
    counted are stored for deduplication, so out-of-order and duplicate rows are supported.
    """

    schema = OBSERVATIONS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checklist: DataFrame,
        locations: DataFrame,
    ):
        super().__init__(spark, folder)
        self._watched = stage(
            deduplicate_by_name(checklist).select("taxon", "watch_status").dropna()
        )
        self._squares = stage(survey_points(locations).drop("x", "y"))
        self._counted = KeyedTable(
            self.folder / "counted", "survey string, taxon string", _OCCURRENCE_KEY
        )
        self._records = KeyedTable(
            self.folder / "records",
            "taxon string, square_x int, square_y int, watch_status string, first_date date, "
            "first_seq bigint, first_survey string, n_surveys bigint",
            ["taxon", "square_x", "square_y"],
        )

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        occurrences = (
            stream.where(F.isnotnull("date_min"))
            .selectExpr(
                "numero_releve AS survey", "lb_nom AS taxon", "date_min", "src_seq"
            )
            .join(self._watched, "taxon")
        )
        return {"records": StreamQuerySpec(occurrences, self._add_finds)}

    def result(self) -> DataFrame:
        return self._records.read().drop("first_seq")

    def _add_finds(self, batch: DataFrame, version: int) -> None:
        first_in_batch = F.min(F.struct("date_min", "src_seq")).alias("first")
        occurrences = stage(
            batch.groupBy(*_OCCURRENCE_KEY, "watch_status").agg(first_in_batch),
            self.spark,
        )
        new_keys = self._counted.add_missing(
            occurrences.select(_OCCURRENCE_KEY), version
        ).selectExpr("*", "1L AS n_new")
        increments = (
            occurrences.join(new_keys, _OCCURRENCE_KEY, "left")
            .join(self._squares, "survey")
            .selectExpr(
                *self._records.key,
                "watch_status",
                "first.date_min AS first_date",
                "first.src_seq AS first_seq",
                "survey AS first_survey",
                "coalesce(n_new, 0) AS n_surveys",
            )
        )
        first_record = F.min(F.struct(*_FIRST_RECORD_COLUMNS))
        aggs = {name: first_record[name] for name in _FIRST_RECORD_COLUMNS}
        self._records.accumulate(
            increments, aggs | {"n_surveys": F.sum("n_surveys")}, version
        )
