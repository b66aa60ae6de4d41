"""Flat NumPy views of Arrow columns for vectorized text processing within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per slice, chosen to keep the derived arrays small relative to worker memory.
SLICE_BYTES = 1 << 20


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each holds at most about ``max_bytes`` in ``column``."""
    for batch in batches:
        # Workers are reused across tasks, and Arrow's pool would otherwise retain memory that NumPy cannot use.
        pa.default_memory_pool().release_unused()
        yield from (
            batch[row_slice]
            for row_slice in iter_bounded_slices(byte_lengths(batch[column]), max_bytes)
        )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that equal keys share a batch. The input must be sorted by the numeric column ``key``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending


def preaggregate_counts(
    batches: Iterable[pa.RecordBatch], max_rows: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the last column, grouped by the other columns, buffering about ``max_rows`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if (
            sum(map(len, pending)) > max_rows
            and sum(map(len, pending := _sum_by_key(pending))) > 3 * max_rows // 4
        ):
            yield from pending
            pending = []
    if pending:
        yield from _sum_by_key(pending)


def _sum_by_key(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    *key_columns, count_column = table.column_names
    sums = table.group_by(key_columns, use_threads=False).aggregate(
        [(count_column, "sum")]
    )
    return sums.rename_columns(table.column_names).to_batches()


def flatten(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as one flat ``dtype`` array plus their offsets. Nulls are treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    flat = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def unflatten(flat: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from flat values and offsets; the inverse of :func:`flatten`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_segments(values: pa.Array, segment_offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the values between consecutive ``segment_offsets`` into one value per segment."""
    flat, byte_offsets = flatten(values)
    return unflatten(flat, byte_offsets[segment_offsets])


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values between consecutive ``offsets``, which must span the whole array."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start
