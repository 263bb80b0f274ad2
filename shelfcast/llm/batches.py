"""Apply vectorised functions to a column in slices of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfcast.session import apply_default_settings

Columns = Mapping[str, np.ndarray | pa.Array]

# Target slice size, in bytes for text or elements for lists. The per-row overhead also bounds the
# row count when rows are very small.
_SLICE_SIZE = 1 << 20
_ROW_OVERHEAD = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few slices, unless the session already sets a limit.

    Text batches reach Spark's default of 64 MB, and every task holds several copies of a batch
    off-heap. The limit does not affect results.
    """
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * _SLICE_SIZE)}
    )


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat items and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from a buffer and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buf, data = values.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Yield row-aligned bounds that split texts or lists into slices of about ``_SLICE_SIZE``."""
    if len(values):
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        starts = lengths_to_offsets(
            length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD
        )[:-1]
        split_points = np.flatnonzero(np.diff(starts // _SLICE_SIZE)) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(values)])
        )


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over the values in slices of about ``_SLICE_SIZE``."""
    return (values[bounds] for bounds in slice_bounds(values))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema_ddl: str,
    compute: Callable[[pa.Array], Columns],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to each slice of ``source``.

    Only the source column is sent to Python workers. Each task uses its own copy of ``compute``.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(compute, iter_slices(batch)):
                arrays = [
                    pa.array(columns[field.name]).cast(field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Workers are reused across tasks and would otherwise retain their largest slice's memory.
        pa.default_memory_pool().release_unused()

    return with_struct_fields(df, compute_batches(source), schema.names)


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names."""
    # Using a generator stops Spark from re-evaluating the struct for each field or later filter.
    temp_names = {f"{name}_{uuid.uuid4().int}": name for name in names}
    expanded_df = df.select("*", inline(array(struct_col)).alias(*temp_names))
    return expanded_df.drop(*names).withColumnsRenamed(temp_names)
