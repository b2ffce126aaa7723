"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lookup_indices(unique_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``unique_keys``, or -1 if it is missing."""
    return pd.Index(unique_keys).get_indexer(keys)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype)
    nonempty = lengths > 0
    sums[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=dtype
    )
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark treats as opaque bytes."""
    values = np.ascontiguousarray(values)
    byte_width = values.itemsize * int(np.prod(values.shape[1:]))
    offsets_buffer = pa.array(offsets * byte_width, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.reshape(-1))],
    )


def flatten_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string array without nulls."""
    array = combine_chunks(array.cast(pa.large_binary()))
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a numeric list array."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of similar byte size to bound memory use, without splitting any text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        byte_offsets = np.linspace(0, ends[-1], -(-ends[-1] // target_bytes) + 1)
        split_indices = sorted(
            set(np.searchsorted(ends, byte_offsets, "right").tolist())
        )
        yield from map(slice, split_indices, split_indices[1:])
