"""Sparse survey-by-taxon presence matrix, partitioned by survey for computation on executors."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vegloom.distributed.ordering import add_row_numbers
from vegloom.distributed.skew import get_target_parallelism
from vegloom.distributed.staging import stage

# Driver memory budget for model fitting.
MODEL_MEMORY_SETTING = "spark.vegloom.modelMemoryBytes"
MODEL_MEMORY_BYTES = 2**31

# Partial sums are merged on executors until at most this many remain to be collected.
_MAX_COLLECTED_PARTIALS = 8
_PARTIALS_PER_TASK = 64


def get_max_taxa(
    spark: SparkSession, values_per_taxon: int, extra_copies: int = 0
) -> int:
    """Return the maximum number of taxa that fit in the model memory budget.

    The budget covers the parameters, one pass's partial sums and total, and ``extra_copies``.
    """
    budget_bytes = int(spark.conf.get(MODEL_MEMORY_SETTING, str(MODEL_MEMORY_BYTES)))
    return budget_bytes // (
        8 * values_per_taxon * (_MAX_COLLECTED_PARTIALS + 2 + extra_copies)
    )


def check_model_size(
    spark: SparkSession, n_taxa: int, values_per_taxon: int, extra_copies: int = 0
) -> None:
    """Raise ``ValueError`` if the model would exceed the session's model memory budget."""
    if n_taxa > get_max_taxa(spark, values_per_taxon, extra_copies):
        raise ValueError(
            f"{n_taxa} distinct names are too many for this model; "
            f"match them to a checklist first, or raise {MODEL_MEMORY_SETTING}"
        )


@dataclass(frozen=True)
class Block:
    """A block of matrix rows in compressed sparse row (CSR) format.

    Row *i* has the column indices ``columns[offsets[i]:offsets[i + 1]]`` and is never empty.
    """

    offsets: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, index_lists: pa.Array | pa.ChunkedArray) -> "Block":
        """Create a block backed by an Arrow array of column index lists."""
        if isinstance(index_lists, pa.ChunkedArray):
            index_lists = index_lists.combine_chunks()
        offsets = index_lists.offsets.to_numpy()
        return cls(offsets - offsets[0], index_lists.flatten().to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of nonzero entries in each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each nonzero entry."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def split(self, n_rows: int) -> Iterator["Block"]:
        """Yield consecutive sub-blocks of at most ``n_rows`` rows."""
        for start in range(0, len(self), n_rows):
            offsets = self.offsets[start : start + n_rows + 1]
            yield Block(offsets - offsets[0], self.columns[offsets[0] : offsets[-1]])

    def by_size(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group rows by length, yielding each group's row indices and 2-D column index array."""
        order = np.argsort(self.sizes, kind="stable")
        sizes, starts = np.unique(self.sizes[order], return_index=True)
        for size, rows in zip(sizes, np.split(order, starts[1:])):
            yield rows, self.columns[self.offsets[rows, None] + np.arange(size)]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense 0/1 array. ``columns`` must be sorted."""
        mask = np.isin(self.columns, columns)
        result = np.zeros((len(self), len(columns)), dtype=np.float32)
        result[self.rows[mask], np.searchsorted(columns, self.columns[mask])] = 1
        return result

    def sum_entries(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=0)

    def row_sums(self, column_values: np.ndarray) -> np.ndarray:
        """Compute ``X @ column_values``."""
        return self.sum_entries(column_values[self.columns])

    def column_sums(self, entry_values: np.ndarray, n_columns: int) -> np.ndarray:
        """Sum per-entry vectors by column."""
        sums = [
            np.bincount(self.columns, values, n_columns) for values in entry_values.T
        ]
        return np.stack(sums, axis=1)

    def rows_by_column(self) -> dict[int, np.ndarray]:
        """Return an inverted index from each non-empty column to its row indices."""
        order = np.argsort(self.columns, kind="stable")
        unique_columns, starts = np.unique(self.columns[order], return_index=True)
        return dict(
            zip(unique_columns.tolist(), np.split(self.rows[order], starts[1:]))
        )

    def columns_of(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated column indices of the given rows."""
        sizes = self.sizes[rows]
        shifts = self.offsets[rows] - (np.cumsum(sizes) - sizes)
        return self.columns[np.repeat(shifts, sizes) + np.arange(sizes.sum())]


@dataclass(frozen=True)
class PresenceMatrix:
    """A distributed, sparse survey-by-taxon presence matrix.

    ``rows`` holds ``survey``, a unique ``row_id`` and the survey's sorted ``columns``.
    ``taxa`` holds ``taxon``, ``n_surveys`` and a zero-based ``column`` index, rarest taxon first.
    """

    rows: DataFrame
    taxa: DataFrame

    @cached_property
    def n_columns(self) -> int:
        """The number of taxa."""
        return self.taxa.count()

    def check_model_size(self, values_per_column: int, extra_copies: int = 0) -> None:
        """Raise ``ValueError`` if a model of this matrix would exceed the memory budget."""
        check_model_size(
            self.rows.sparkSession, self.n_columns, values_per_column, extra_copies
        )

    def column_totals(self) -> np.ndarray:
        """Return the survey count for each column."""
        self.check_model_size(1)
        return np.sort(self.taxa.select("n_surveys").toArrow()[0].to_numpy()).astype(
            float
        )

    def total(
        self, kernel: Callable[[Block], np.ndarray], shape: Sequence[int]
    ) -> np.ndarray:
        """Sum the results of ``kernel`` over all blocks in one pass, using tree aggregation."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_partial(
                sum((kernel(Block.of(b["columns"])) for b in batches), np.zeros(shape))
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield _serialize_partial(_sum_partials(batches, shape))

        partials_df = self._lists.mapInArrow(sum_partition, "part binary")
        n_partials = self._n_partitions
        while n_partials > _MAX_COLLECTED_PARTIALS:
            n_partials = math.ceil(n_partials / _PARTIALS_PER_TASK)
            partials_df = partials_df.repartition(n_partials).mapInArrow(
                merge_partials, "part binary"
            )
        return _sum_partials(partials_df.toArrow().to_batches(), shape)

    def per_survey(self, kernel: Callable[[Block], np.ndarray]) -> DataFrame:
        """Return each ``survey`` with the ``values`` vector that ``kernel`` computes for it."""

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _to_list_array(kernel(Block.of(batch["columns"])))
                yield pa.record_batch({"survey": batch["survey"], "values": values})

        schema = "survey string, values array<double>"
        return self.rows.select("survey", "columns").mapInArrow(apply_kernel, schema)

    def per_taxon(self, parameters: np.ndarray) -> DataFrame:
        """Return ``taxa`` with a ``values`` column holding each taxon's row of ``parameters``."""
        table = pa.table(
            {"column": np.arange(len(parameters)), "values": _to_list_array(parameters)}
        )
        return self.taxa.join(self.taxa.sparkSession.createDataFrame(table), "column")

    def surveys_and_taxa(
        self, kernel: Callable[[Block], np.ndarray], parameters: np.ndarray
    ) -> DataFrame:
        """Union ``per_survey`` and ``per_taxon`` in long format: ``(kind, name, index, value)``."""
        dfs_by_kind = {
            "survey": self.per_survey(kernel),
            "taxon": self.per_taxon(parameters),
        }
        values = F.posexplode("values").alias("index", "value")
        surveys_df, taxa_df = (
            df.select(F.lit(kind).alias("kind"), F.col(kind).alias("name"), values)
            for kind, df in dfs_by_kind.items()
        )
        return surveys_df.unionByName(taxa_df)

    @cached_property
    def _lists(self) -> DataFrame:
        return self.rows.select("columns")

    @cached_property
    def _n_partitions(self) -> int:
        return self._lists.rdd.getNumPartitions()


def build_presence_matrix(
    presence_df: DataFrame, min_surveys: int = 1, column_key: Sequence[str] = ("taxon",)
) -> PresenceMatrix:
    """Build a presence matrix from distinct ``(survey, taxon)`` rows.

    Taxa that occur in fewer than ``min_surveys`` surveys are dropped.
    """
    key_cols = list(column_key)
    presence_df = stage(presence_df.select("survey", *key_cols))
    counts_df = presence_df.groupBy(key_cols).agg(F.count("*").alias("n_surveys"))
    frequent_df = counts_df.where(F.col("n_surveys") >= min_surveys)
    taxa_df = add_row_numbers(frequent_df, "column", ["n_surveys", *key_cols], start=0)
    rows_df = (
        presence_df.join(taxa_df, key_cols)
        .repartition(get_target_parallelism(presence_df.sparkSession), "survey")
        .groupBy("survey")
        .agg(F.sort_array(F.collect_list(F.col("column").cast("int"))).alias("columns"))
        .withColumn("row_id", F.monotonically_increasing_id())
    )
    return PresenceMatrix(stage(rows_df), taxa_df)


def _serialize_partial(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": [values.tobytes()]})


def _sum_partials(
    batches: Iterator[pa.RecordBatch], shape: Sequence[int]
) -> np.ndarray:
    partials = (
        np.frombuffer(payload.as_py()) for batch in batches for payload in batch["part"]
    )
    return sum((partial.reshape(shape) for partial in partials), np.zeros(shape))


def _to_list_array(values: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.astype(float).ravel())
