"""Utilities for resizing Arrow batches and converting ragged arrays between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text per slice. Intermediate arrays need roughly 20x the memory of the input text.
WORKING_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `WORKING_BYTES` in `column`. Oversized values are never split.

    Unused memory is released after each batch, because workers are reused across tasks and their allocators would
    otherwise retain the peak allocation.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // WORKING_BYTES)
        ):
            yield batch.slice(start, end - start)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = int(group_bounds(batch, keys)[-2])
        if last_group_start or (
            pending and any(pending[-1][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the `run_bounds` of the numeric columns named in `keys`."""
    return run_bounds(*(batch[key].to_numpy() for key in keys))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(
    marks: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and row-relative start and end of each run of True in the ragged mask `marks`."""
    row_indices = offsets_to_row_indices(offsets)
    bounds = run_bounds(marks, row_indices)
    starts = bounds[:-1][marks[bounds[:-1]]]
    ends = bounds[1:][marks[bounds[:-1]]]
    rows = row_indices[starts]
    return rows, starts - offsets[rows], ends - offsets[rows]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `start .. start + size - 1` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each ragged row of `values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_list_array(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray
) -> pa.Array:
    """Group structs into `row_count` lists by `row_indices`, which must be sorted in ascending order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return list_array(structs, np.searchsorted(row_indices, np.arange(row_count + 1)))
