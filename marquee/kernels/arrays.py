"""Arrow batch helpers and conversions between Arrow list arrays and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def find_member_indices(
    lists: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and `value_set` position of each list element found in `value_set`."""
    positions = np.asarray(
        pc.index_in(pc.list_flatten(lists), value_set).fill_null(-1), dtype=np.int64
    )
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0))
    rows = np.repeat(np.arange(len(lists)), lengths)
    return rows[positions >= 0], positions[positions >= 0]


def append_profiles(
    batches: Iterable[pa.RecordBatch], catalog: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Append a `profile` column with the sorted, distinct tokens of each row's `seen` movies.

    `catalog` has columns (movie_id, tokens), with one row per movie.
    """
    movie_ids, token_sets = (
        catalog[name].combine_chunks() for name in ("movie_id", "tokens")
    )
    vocabulary = pc.unique(token_sets.values).sort(null_placement="at_start")
    encoded_sets = pa.ListArray.from_arrays(
        token_sets.offsets, pc.index_in(token_sets.values, vocabulary)
    )
    for batch in batches:
        rows, movie_indices = find_member_indices(batch["seen"], movie_ids)
        seen_tokens = encoded_sets.take(movie_indices)
        flat_indices = np.repeat(
            rows * len(vocabulary), np.diff(seen_tokens.offsets)
        ) + np.asarray(seen_tokens.values)
        rows, token_ids = np.divmod(np.unique(flat_indices), len(vocabulary))
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        profiles = pa.ListArray.from_arrays(offsets, vocabulary.take(token_ids))
        yield batch.append_column("profile", profiles)


def one_row_per_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on `key`, keeping the first row."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))


def count_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group identical rows within each batch and append a `count` column."""
    for batch in batches:
        columns = batch.column_names
        counts = (
            pa.table(batch)
            .group_by(columns, use_threads=False)
            .aggregate([([], "count_all")])
        )
        counts = counts.select([*columns, "count_all"]).rename_columns(
            [*columns, "count"]
        )
        yield from counts.to_batches()
