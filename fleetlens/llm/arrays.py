"""NumPy and Arrow helpers for use inside Spark tasks.

Ragged data is stored as a flat array plus *offsets*: each row's start, then the last row's end.
"""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row. Empty rows sum to zero."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges, each weighing under ``limit`` excluding its last row."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return pairwise([*starts.tolist(), len(weights)])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as raw bytes, which Spark transfers much faster than a list of numbers."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into flat values and row offsets."""
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_matrix(column: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def release_memory() -> None:
    """Return freed memory to the OS so that a reused Python worker does not retain it.

    Arrow has its own memory pool. Memory freed by NumPy and the tokenizer stays in the C allocator.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def slice_batches(
    batches: Batches, column: str, max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to keep intermediate arrays small for any batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes, max_bytes):
            yield batch.slice(start, end - start)
        # Workers are reused, and would otherwise hold on to their largest batch's memory.
        pa.default_memory_pool().release_unused()


def iter_key_groups(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of rows with equal integer keys in a sorted partition."""
    buffered, current_key = [], None
    for batch in batches:
        key_rows = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        starts = np.flatnonzero(
            np.any([run_start_mask(column) for column in key_rows.T], axis=0)
        )
        for start, end in pairwise([*starts.tolist(), len(batch)]):
            key = key_rows[start].tolist()
            if buffered and key != current_key:
                yield pa.concat_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            current_key = key
    if buffered:
        yield pa.concat_batches(buffered)
