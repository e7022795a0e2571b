"""Ragged array helpers for tasks: flat NumPy values with segment offsets, and conversion to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Expand ranges into one concatenated array of positions."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of consecutive equal values, and the run offsets."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return values[run_starts], np.append(run_starts, len(values))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys in ascending order and return them with their original indices.

    If a key and its index can be packed into 64 bits, use a plain sort, which is several times faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = np.sort(
        keys.astype(np.uint64) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed >> index_bits).astype(keys.dtype), (
        packed & (1 << index_bits) - 1
    ).view(np.int64)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key. Keys must be non-negative."""
    sorted_keys, order = sort_with_indices(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(sorted_keys, prepend=sorted_keys[:1]) != 0)
    return ranks


def bounded_slices(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Batch consecutive segments into slices of at most ``batch_size`` values plus one segment."""
    _, boundaries = run_length_encode(offsets[:-1] // batch_size)
    return map(slice, boundaries[:-1].tolist(), boundaries[1:].tolist())


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate((starts[:1], starts[gaps + 1])), np.concatenate(
        (ends[gaps], ends[-1:])
    )


def outside_spans_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list column. Null lists are treated as empty."""
    lists = _combine_chunks(column)
    return lists.flatten().to_numpy(), list_offsets(lists)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of the lists within their flattened values."""
    return sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array with one value per segment, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    strings = _combine_chunks(column.cast(pa.large_binary()))
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def group_spans_by_segment(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans into one list per segment, with positions relative to the segment start."""
    segment_starts = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - segment_starts, ends - segment_starts], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
