"""Helpers for passing Arrow batches to NumPy code in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 256 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _equal_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` for each run of consecutive equal keys."""
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return ((start, stop - start) for start, stop in pairwise(boundaries))


def slice_by_bytes(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, length)`` of string or binary slices up to ``slice_bytes`` plus one value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return _equal_key_runs((np.cumsum(sizes) - sizes) // slice_bytes)


def sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``kernel`` on slices of all columns, sized by the first.

    The JVM and Python hold several copies of each batch and its result, so this sets a batch size
    limit suited to full documents unless the session already configures one.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        spans = slice_by_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [kernel(*(c.slice(*span) for c in columns)) for span in spans]
        )

    # Kernels are deterministic. The flag only stops Spark from re-evaluating the UDF per reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Yield a batch iterator per group. ``batches`` must be sorted by integer column ``key``."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        if batch.num_rows
        for run in _equal_key_runs(batch[key].to_numpy())
    )
    return (group for _, group in groupby(chunks, lambda chunk: chunk[key][0].as_py()))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting the bytes of ``data`` at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_binary_array``. Also accepts string arrays; values must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Invert ``matrix_to_list_array``. Requires at least one row."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), len(lists[0]))
