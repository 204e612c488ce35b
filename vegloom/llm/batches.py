"""Apply vectorized functions to whole texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vegloom.llm.arrays import slice_by_weight
from vegloom.llm.rows import text_or_empty

MEGABYTE = 2**20

Columns = Mapping[str, pa.Array | np.ndarray]


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[Columns]],
    output_schema: str,
    batch_bytes: int = MEGABYTE,
) -> Column:
    """Compute a struct column matching ``output_schema`` from each row's text.

    ``func`` receives an iterator over a task's text batches and yields the output columns for each.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sub_batches = (
            texts[row_slice]
            for texts in batches
            for row_slice in slice_by_bytes(texts, batch_bytes)
        )
        for columns in func(sub_batches):
            yield pa.record_batch(columns).to_struct_array()

    return F.arrow_udf(process_batches, StructType.fromDDL(output_schema))(
        text_or_empty()
    )


def flat_map_texts(
    df: DataFrame,
    key: Column,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    output_schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Map each text to zero or more rows, each carrying the ``key`` of its source row.

    ``func`` receives a batch of texts. It returns the source text index of each output row and the
    columns in ``output_schema``.
    """
    keyed_df = df.select(key, text_or_empty().alias("text"))
    schema = StructType([keyed_df.schema[0], *StructType.fromDDL(output_schema)])
    key_name = keyed_df.columns[0]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], batch_bytes):
                text_indices, columns = func(batch["text"][row_slice])
                yield pa.record_batch(
                    {key_name: batch[key_name][row_slice].take(text_indices), **columns}
                )

    return keyed_df.mapInArrow(process_batches, schema)


def slice_by_bytes(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``batch_bytes`` each. Texts are never split."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), batch_bytes)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
