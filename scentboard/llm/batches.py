"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Target number of text bytes, or list elements, that a task processes at a time.
SLICE_SIZE = 1 << 20


def map_in_slices(
    transform: Callable[[Iterable[pa.Array]], Iterator[pa.Array]],
    values: Column,
    result_type: str,
) -> Column:
    """Apply a generator to a non-null binary or list column, calling it once per task.

    The generator receives slices of about ``SLICE_SIZE``, so its memory use does not depend on
    Spark's batch size. A single value is never split, even if it is larger.
    """

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return transform(
            batch_slice for batch in batches for batch_slice in iter_slices(batch)
        )

    # Catalyst would otherwise repeat the call for each filter or expression that uses the result.
    return arrow_udf(transform_batches, result_type).asNondeterministic()(values)


def iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a non-null binary or list array into slices of about ``SLICE_SIZE``."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(batch.type) else pc.binary_length
    )
    _, offsets = runs(
        np.cumsum(length_fn(batch).to_numpy(), dtype=np.int64) // SLICE_SIZE
    )
    return (batch[start:end] for start, end in zip(offsets[:-1], offsets[1:]))


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning each run's value and the run boundary offsets."""
    starts = np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )
    return values[starts], np.append(starts, len(values))


def ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` numbers that begin at ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a NumPy buffer as an Arrow binary array delimited by the given byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and offsets; the inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_isin(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``numpy.isin``, using a hash table instead of a sort."""
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )
