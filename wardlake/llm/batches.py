"""Utilities for processing Arrow record batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text; this size keeps them in CPU cache.
SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_ROWS_PER_BATCH = 4096
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow` while limiting executor off-heap memory usage.

    If the session has no Arrow batch size configured, this sets it to `BATCH_BYTES` for the rest
    of the session.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def slice_batches(
    batches: Batches, slice_bytes: int = SLICE_BYTES, column: str = "text"
) -> Batches:
    """Split batches at row boundaries into slices with about `slice_bytes` bytes of `column`."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> DataFrame:
    """Apply `func` to each batch slice; it must return the `schema` columns as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, slice_bytes, column):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def map_row_stream(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order and as tuples, through a stateful generator."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        input_rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(
                len(value) for value in row if isinstance(value, (str, bytes))
            )
            if len(buffer) == _ROWS_PER_BATCH or buffer_bytes >= SLICE_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    return map_batches(df, process_partition, schema)


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list, via NumPy when lossless as that is several times faster."""
    if column.null_count or pa.types.is_nested(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of a string array's offset and data buffers."""
    _, offset_buffer, data_buffer = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets, np.frombuffer(data_buffer or b"", np.uint8)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_ids(packed: Sequence[bytes]) -> pa.ListArray:
    """Unpack byte strings of native-endian int32 values into lists of ids."""
    lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    return to_list_array(
        lengths_to_offsets(lengths), np.frombuffer(b"".join(packed), np.int32)
    )
