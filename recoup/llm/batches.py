"""Utilities for running NumPy code on a column in size-bounded slices, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Built = TypeVar("Built")


def sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``kernel`` on about ``slice_bytes`` of string, binary or struct values at a time.

    The UDF is marked nondeterministic so that Spark does not re-evaluate the kernel for each reference.
    If the session has no Arrow batch byte limit, a low one is set, because executors retain much of the
    memory allocated for large batches.
    """

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _coalesce_batches(slice_bytes // 2, batches):
            for row_slice in iter_bounded_slices(byte_sizes(values), slice_bytes):
                yield kernel(values[row_slice])
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def _coalesce_batches(
    min_bytes: int, batches: Iterator[pa.Array]
) -> Iterator[pa.Array]:
    """Concatenate consecutive small batches until they reach ``min_bytes``."""
    buffer = []
    for values in batches:
        buffer.append(values)
        if sum(batch.nbytes for batch in buffer) >= min_bytes:
            combined, buffer = pa.concat_arrays(buffer), []
            yield combined
    if buffer:
        yield pa.concat_arrays(buffer)


def broadcast_model(
    spark: SparkSession, loader: Callable[[bytes], Built], content: bytes
) -> Callable[[], Built]:
    """Broadcast a model file and return a getter. Each Python worker loads the model once and reuses it across tasks."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_model() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = loader(cache["content"])
        return cache["built"]

    return get_model


def iter_bounded_slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices with a total size of about ``limit``. Only a slice's last item can push it over."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")), len(sizes)
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte size of each value: exact for strings and binaries, estimated for structs and numeric lists."""
    if pa.types.is_struct(values.type):
        return sum(map(byte_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        return 8 * values.value_lengths().fill_null(0).to_numpy()
    return pc.binary_length(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_struct_array(**fields: object) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
