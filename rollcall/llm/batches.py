"""Helpers for running NumPy and Arrow kernels over documents in size-bounded sub-batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from rollcall.functions.columns import evaluate_once

# Maximum input size per kernel call. A larger document gets its own sub-batch.
SUB_BATCH_BYTES = 2 * 1024 * 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Source = TypeVar("Source")
Built = TypeVar("Built")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few sub-batches, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def with_arrow_column(
    df: DataFrame,
    col_name: str,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    values: Column | None = None,
) -> DataFrame:
    """Add or replace `col_name` by applying `kernel` as an Arrow UDF.

    The input is `values`, which defaults to the sanitized text. No other column leaves the JVM.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch)):
                yield kernel(batch[row_slice])

    limit_arrow_batches(df.sparkSession)
    result = arrow_udf(apply_kernel, return_type)(
        sanitized_text() if values is None else values
    )
    return df.withColumn(col_name, evaluate_once(result))


def rewrite_texts(
    df: DataFrame, rewrite: Callable[[pa.Array], Iterable[str]]
) -> DataFrame:
    """Apply `rewrite` to the `text` column, preserving nulls."""

    def kernel(texts: pa.Array) -> pa.Array:
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(list(rewrite(texts.fill_null(""))), pa.string(), mask=null_mask)

    return with_arrow_column(df, "text", kernel, "string", make_valid_utf8("text"))


def map_documents(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Mapping[str, object]], schema: str
) -> DataFrame:
    """Sanitize `text` and apply `kernel` to each sub-batch with `mapInArrow`.

    The kernel returns a mapping of column names to arrays and may emit any number of rows.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch["text"])):
                yield pa.record_batch(dict(kernel(batch[row_slice])))

    limit_arrow_batches(df.sparkSession)
    return df.withColumn("text", sanitized_text()).mapInArrow(apply_kernel, schema)


def broadcast_factory(
    spark: SparkSession, build: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Broadcast `source` and return a getter that builds an object from it once per Python worker.

    `source` must be plain data of bounded size. Tasks of the same stage on the same worker share
    the instance, including any state it caches.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, limit: int | None = None) -> Iterator[slice]:
    """Yield contiguous slices of total size at most `limit`. An oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        cutoff = (
            np.searchsorted(
                offsets, offsets[start] + (limit or SUB_BATCH_BYTES), "right"
            )
            - 1
        )
        stop = max(start + 1, int(cutoff))
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the size of each value in bytes, including nested data."""
    if pa.types.is_struct(values.type):
        return sum(map(byte_lengths, values.flatten()))
    if pa.types.is_list(values.type):
        offsets = sizes_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return np.diff(sizes_to_offsets(byte_lengths(values.flatten()))[offsets])
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.bit_width // 8)
    return pc.binary_length(values).fill_null(0).to_numpy()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes and the value offsets into that view."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of `items`, split at the element `offsets`."""
    byte_offsets = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting `items` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
