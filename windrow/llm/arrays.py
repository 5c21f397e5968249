"""NumPy and Arrow helpers shared by several operators' executor-side code.

A span is a half-open range. A list of spans is stored as parallel arrays of starts and ends.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Spans = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flattened array, followed by the end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> Spans:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def uncovered_mask(spans: Spans, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true outside the already merged `spans`."""
    boundaries = np.concatenate(([0], np.column_stack(spans).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of `values`, split at the given element offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from `values`, split at the given offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def split_spans_by_row(
    spans: Spans, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split merged spans at row offsets and return each row's spans and their total length."""
    starts, ends = spans
    first_rows = np.searchsorted(offsets, starts, "right") - 1
    row_counts = np.searchsorted(offsets, ends) - first_rows
    rows = concat_ranges(first_rows, row_counts)
    starts = np.maximum(np.repeat(starts, row_counts) - offsets[rows], 0)
    ends = np.minimum(np.repeat(ends, row_counts), offsets[rows + 1]) - offsets[rows]
    rows, starts, ends = (values[starts < ends] for values in (rows, starts, ends))
    list_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    covered_lengths = np.diff(lengths_to_offsets(ends - starts)[list_offsets])
    return to_lists(to_structs(start=starts, end=ends), list_offsets), covered_lengths
