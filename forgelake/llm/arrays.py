"""Executor-side NumPy helpers for hashing, ragged arrays, grouping and payload compression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative keys. Small keys are downcast to enable radix sort."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct non-negative key with its indices, both in ascending order."""
    order = stable_argsort(keys)
    offsets = find_run_offsets(keys[order])
    for start, end in zip(offsets, offsets[1:]):
        yield int(keys[order[start]]), order[start:end]


def lookup_sorted(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order of appearance and the dictionary code of each value, without sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def representative_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of one occurrence of each code produced by :func:`factorize`."""
    indices = np.zeros(codes.max(initial=-1) + 1, np.intp)
    indices[codes] = np.arange(len(codes))
    return indices


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, which must not contain nulls."""
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


def pack(*columns: np.ndarray) -> bytes:
    """Serialize and compress equal-length integer columns.

    Ascending columns are delta-encoded. Values are split into byte planes and all-zero high-order planes are dropped,
    so small values take little space. The header stores each column's base value, delta flag and byte width.
    """
    header = [len(columns), len(columns[0])]
    byte_planes = []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        is_sorted = len(values) > 0 and bool((values[1:] >= values[:-1]).all())
        base = values[0] if is_sorted else 0
        values = values - np.append(base, values[:-1]) if is_sorted else values
        byte_width = (int(values.view(np.uint64).max(initial=0)).bit_length() + 7) // 8
        header += [base, is_sorted, byte_width]
        byte_planes.append(
            np.ascontiguousarray(
                values.view(np.uint8).reshape(-1, 8).T[:byte_width]
            ).tobytes()
        )
    return zstandard.compress(
        b"".join([np.array(header, "<i8").tobytes(), *byte_planes]), 1
    )


def unpack(payload: bytes) -> np.ndarray:
    """Decode a :func:`pack` payload into a matrix with one row per packed column."""
    data = zstandard.decompress(payload)
    num_columns, length = np.frombuffer(data, "<i8", 2).tolist()
    header = np.frombuffer(data, "<i8", 2 + 3 * num_columns)
    columns = np.zeros((num_columns, length), "<i8")
    offset = header.nbytes
    for column, (base, is_sorted, byte_width) in zip(
        columns, header[2:].reshape(num_columns, 3).tolist()
    ):
        for byte_plane in column.view(np.uint8).reshape(length, 8).T[:byte_width]:
            byte_plane[:] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        if is_sorted:
            column[:] = np.cumsum(column) + base
    return columns
