"""Utilities for converting between Arrow and NumPy arrays and for rebatching record batches."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying the bytes. This is the inverse of `to_byte_buffer`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix, zero-padding lists shorter than `width`."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix[has_value] = np.asarray(pc.list_flatten(vectors))
    return matrix


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `size` bytes of a text column, regardless of input batch boundaries."""
    buffer, bytes_seen = [], 0
    for batch in batches:
        offsets = bytes_seen + sizes_to_offsets(
            np.asarray(pc.binary_length(batch[column])) + 1
        )
        split_points = [0, *(np.flatnonzero(np.diff(offsets // size)) + 1).tolist()]
        for start, end in pairwise(split_points):
            yield pa.concat_batches([*buffer, batch[start:end]])
            buffer = []
        if split_points[-1] < len(batch):
            buffer.append(batch[split_points[-1] :])
        bytes_seen = offsets[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key` so that all rows with the same key are in one batch."""
    buffer = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*buffer, batch])
        keys = np.asarray(batch[key])
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch[:last_key_start]
        buffer = [batch[last_key_start:]]
    yield from buffer


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches sorted by `key` into (key value, batch iterator) pairs."""

    def iter_runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(
                mark_run_starts(np.asarray(batch[key]))
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
            )

    return groupby(iter_runs(), lambda run: run[key][0].as_py())
