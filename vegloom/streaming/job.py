"""Base class for streaming jobs: file source, checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vegloom.distributed.folders import Folder
from vegloom.distributed.staging import scratch_scope

_POLL_INTERVAL_SECONDS = 5


class StreamQuerySpec(NamedTuple):
    """A streaming DataFrame and the callback that writes each micro-batch as a given version."""

    rows: DataFrame
    store: Callable[[DataFrame, int], object]


class StreamJob(ABC):
    """A streaming job whose micro-batches update tables under ``folder``.

    Micro-batch *n* reads the table state before version *n + 1* and then writes that version.
    Replaying a batch after a restart is therefore idempotent, so no input is lost or counted twice.
    All job state is stored in those tables. There is no watermark, so input may arrive out of
    order, and executors hold no state.
    """

    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    @abstractmethod
    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        """Return the job's query specs for an input stream, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def read_inbox(
        self, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from ``input_dir`` using the job's declared schema.

        Each micro-batch reads all new files, or the oldest ``files_per_batch`` of them.
        """
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir, recursiveFileLookup=True)

    def start(
        self, stream: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints if present.

        ``every`` is a trigger interval such as '1 minute'. Without it, the queries process all
        available input and then stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            spec.rows.writeStream.foreachBatch(self._sink(spec))
            .option("checkpointLocation", (self.folder / "checkpoints" / name).path)
            .trigger(**trigger)
            .start()
            for name, spec in self.flows(stream).items()
        ]

    def follow(
        self,
        input_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> None:
        """Process files added to ``input_dir`` since the last run; keep running if ``every`` is set.

        If one of the job's queries fails, the others are stopped and its error is raised.
        """
        queries = running = self.start(
            self.read_inbox(input_dir, files_per_batch), every
        )
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _sink(self, spec: StreamQuerySpec) -> Callable[[DataFrame, int], None]:
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                spec.store(batch, batch_id + 1)

        return write_batch
