"""Vectorized NumPy and Arrow helpers for processing batches of texts within a task.

Variable-length rows are stored as one flat array plus row offsets (`bounds`): row `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 2 * 2**20


class DictionaryEncodedParts(NamedTuple):
    """Texts split into parts: the distinct parts, and each text as a row of indices into them."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def byte_lookup_table(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean table marking the byte values in `members`."""
    return np.isin(np.arange(256), list(members))


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with each row's bytes as one value."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the row offsets into `lists.flatten()`, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive rows to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_row(bounds: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row, or 0 for an empty row."""
    sums = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts or lists, each at most `size` bytes or items plus one row."""
    starts = (
        list_offsets(texts) if pa.types.is_list(texts.type) else raw_bytes(texts)[1]
    )[:-1]
    split_points = [
        0,
        *(np.flatnonzero(np.diff(starts // size)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, split_points, split_points[1:])


def map_slices(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *extra_columns: pa.Array,
    size: int = SLICE_BYTES
) -> pa.Array:
    """Apply `func(texts, *extra_columns)` per slice to bound memory regardless of batch size."""
    columns = (texts, *extra_columns)
    return pa.concat_arrays(
        [func(*(c[rows] for c in columns)) for rows in iter_slices(texts, size)]
    )


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches, one per slice of `column`."""
    return (
        batch[rows]
        for batch in batches
        if len(batch)
        for rows in iter_slices(batch[column], size)
    )


def dictionary_encode_parts(
    parts: pa.Array, bounds: np.ndarray
) -> DictionaryEncodedParts:
    """Dictionary-encode the parts of a batch of texts."""
    encoded = pc.dictionary_encode(parts)
    return DictionaryEncodedParts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds
    )


def split_words(texts: pa.Array) -> DictionaryEncodedParts:
    """Split each text into words on ASCII whitespace, dropping empty strings."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    bounds = list_offsets(lists)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return dictionary_encode_parts(
        words.filter(non_empty), lengths_to_offsets(non_empty)[bounds]
    )


def to_python_list(values: pa.Array) -> list:
    """Convert to a Python list like `to_pylist`, but several times faster for strings."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and 64-bit hash of each sliding window of `width` values within a row."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(n_windows, np.uint64)
    for shift in range(width):
        combined = combined * 0x9E3779B97F4A7C15 + hashes[shift : shift + n_windows]
    row_idx = parent_row_indices(bounds)
    starts = np.flatnonzero(row_idx[:n_windows] == row_idx[len(row_idx) - n_windows :])
    return starts, mix64(combined[starts])
