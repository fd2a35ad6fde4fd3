"""Shared NumPy and Arrow helpers that operators use inside their tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size up to ``limit``; an oversized row gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each group.

    Returns the index of the first row and the end position of each merged span.
    """
    order = np.lexsort([starts, *reversed(group_keys)])
    group_offsets = np.cumsum(changes(*[key[order] for key in group_keys])) << 32
    running_max_end = np.maximum.accumulate(ends[order] + group_offsets)
    is_start = np.ones(len(order), bool)
    is_start[1:] = (starts[order] + group_offsets)[1:] > running_max_end[:-1]
    return order[is_start], (running_max_end - group_offsets)[np.roll(is_start, -1)]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per ``bucket``, with a list for each column.

    This amortizes the per-row shuffle overhead over many small entries.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(changes(buckets[order]))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: list_array(offsets, values[order]) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), **list_columns}
    )


def flatten_list_columns(
    table: pa.Table | pa.RecordBatch, *names: str
) -> list[np.ndarray]:
    """Flatten list columns, such as those built by ``pack_by_bucket``, into NumPy arrays."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]
