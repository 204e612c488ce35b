"""Streaming ingestion of extract files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.staging import stage
from vegloom.schema import EXTRACT_FILES_SCHEMA
from vegloom.sources.batches import AppendTable, KeyedTable
from vegloom.sources.extracts import file_lines, header_names, missing_required
from vegloom.streaming.job import StreamQuerySpec, StreamJob


class ExtractIngestionStream(StreamJob):
    """Archive each valid file once and log every file as ``stored``, ``refused`` or ``resent``.

    Files must arrive ordered by ``received_at``, then ``file_id``. Duplicates are detected by the
    SHA-256 digest of their content, with no time limit. The archive is plain Parquet in
    ``<folder>/archive``, partitioned by batch.
    """

    schema = EXTRACT_FILES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._archive = AppendTable(
            self.folder / "archive", EXTRACT_FILES_SCHEMA.toDDL()
        )
        self._originals = KeyedTable(
            self.folder / "originals", "digest string, original_id bigint", ["digest"]
        )
        self._ledger = KeyedTable(
            self.folder / "ledger",
            "file_id bigint, status string, original_id bigint, n_lines bigint",
            ["file_id"],
        )

    def flows(self, stream: DataFrame) -> dict[str, StreamQuerySpec]:
        content = F.col("content")
        data_lines = F.filter(
            file_lines(content), lambda line, index: (index > 0) & (line != "")
        )
        annotated_files = stream.withColumns(
            {
                "digest": F.sha2(content, 256),
                "refused": F.size(missing_required(header_names(content))) > 0,
                "n_lines": F.size(data_lines),
            }
        )
        return {"ledger": StreamQuerySpec(annotated_files, self._take_in)}

    def archive(self) -> DataFrame:
        """Return the archived files."""
        return self._archive.read()

    def compact_archive(self, path: str) -> None:
        """Write a compacted copy of the current archive to ``path``, sorted by arrival order."""
        self.archive().orderBy("received_at", "file_id").write.parquet(path)

    def result(self) -> DataFrame:
        return self._ledger.read()

    def _take_in(self, batch: DataFrame, version: int) -> None:
        files = stage(batch, self.spark)
        first_file_id = F.min_by("file_id", F.struct("received_at", "file_id")).alias(
            "original_id"
        )
        digests = files.groupBy("digest").agg(first_file_id)
        self._originals.add_missing(digests, version)
        originals = stage(
            self._originals.lookup(digests.select("digest"), before=version + 1)
        )
        status = (
            F.when(F.col("original_id") != F.col("file_id"), "resent")
            .when(F.col("refused"), "refused")
            .otherwise("stored")
        )
        file_statuses = files.join(originals, "digest").withColumn("status", status)
        accepted_files = self._ledger.commit(file_statuses, version).where(
            "status = 'stored'"
        )
        self._archive.commit(
            files.join(accepted_files, "file_id", "left_semi"), version
        )
