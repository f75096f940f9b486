"""Executor-side kernels for suffix-array deduplication.

A window is a substring of exactly `length` bytes, and a seed is a shorter k-mer within it. A
window's anchor is its minimizer, the seed with the lowest hash, so identical windows have the same
anchor at the same offset. Consecutive windows that share an anchor form a passage: `count` windows,
the first of which begins at `start`, `lead` bytes before the anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from marquee.llm.kernels.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    mark_run_starts,
    to_byte_buffer,
)
from marquee.llm.kernels.suffix_sort import deep_shallow_sort

# Location of a passage within its document, packed into a single 64-bit integer for Spark.
LOCATION_DTYPE = np.dtype([("lead", "<u2"), ("count", "<u2"), ("start", "<u4")])
# Number of bytes past the seed that multikey quicksort compares before switching to blind tries.
SHALLOW_DEPTH = 16
_POSITION_BITS = 17
_WINDOWS_PER_CHUNK = 1 << 15


def seed_length(length: int) -> int:
    """Return the largest power of two up to a third of the window length, and at least 1."""
    return 1 << max(length // 3, 1).bit_length() - 1


def find_passages(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (row, seed hash, location) arrays of passages that cover every window exactly once."""
    data, offsets = to_byte_buffer(texts)
    byte_hashes = (
        np.random.default_rng(0).integers(1 << 64, size=256, dtype=np.uint64) | 1
    )
    seed_len = seed_length(length)
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        hashes = byte_hashes[
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1]
        ]
        for level in range(seed_len.bit_length() - 1):
            hashes = hashes[: -(1 << level)] * byte_hashes[level] + hashes[1 << level :]
        positions = np.arange(len(hashes), dtype=np.uint64)
        packed_keys = hashes >> _POSITION_BITS << _POSITION_BITS | positions
        minimizers = _sliding_minimum(packed_keys, length - seed_len + 1)

        starts = np.flatnonzero(mark_run_starts(minimizers))
        anchors = (minimizers[starts] % (1 << _POSITION_BITS)).astype(np.int64)
        rows = np.searchsorted(offsets, chunk_start + anchors, side="right") - 1
        ends = np.minimum(
            chunk_start + np.append(starts[1:], len(minimizers)),
            offsets[rows + 1] - length + 1,
        )
        starts = np.maximum(chunk_start + starts, offsets[rows])
        locations = np.empty(len(rows), LOCATION_DTYPE)
        locations["lead"], locations["count"] = (
            chunk_start + anchors - starts,
            ends - starts,
        )
        locations["start"] = starts - offsets[rows]
        is_valid = starts < ends
        yield rows[is_valid], hashes[anchors[is_valid]].view(np.int64), locations[
            is_valid
        ].view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_seeds(
    data: np.ndarray, anchors: np.ndarray, length: int, salts: np.ndarray
) -> np.ndarray:
    """Return the salted FNV-1a hash of the seed at each anchor."""
    hashes = salts.astype(np.int32) << 8
    for offset in range(seed_length(length)):
        hashes = (hashes ^ data[anchors + offset]) * 0x01000193
    return hashes


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    offsets = sizes_to_offsets(sizes)
    return from_byte_buffer(
        data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])], offsets
    )


def classify_windows(
    passages: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (duplicate, first occurrence) masks for the windows in a batch of passages.

    Both masks have one row per passage and one column per window. Suffix arrays are built at the
    anchors for both the forward and the reversed text. Two windows are equal if their anchors share
    a longest common prefix (LCP) interval in both arrays, with prefixes long enough to cover the
    window on each side of the anchor.
    """
    data, offsets = to_byte_buffer(passages["text"])
    lead = np.asarray(passages["lead"])
    bucket = np.asarray(passages["bucket"])
    num_windows = np.diff(offsets) - length + 1
    seed_len = seed_length(length)
    context = sliding_window_view(np.pad(data, length), 2 * length)[offsets[:-1] + lead]
    forward = deep_shallow_sort(context[:, length:], bucket, seed_len + SHALLOW_DEPTH)
    backward = deep_shallow_sort(
        context[:, length - 1 :: -1].copy(), bucket, SHALLOW_DEPTH
    )

    sort_keys = [np.asarray(passages[name]) for name in ("start", "text_hash", "doc")]
    sort_keys[0] = sort_keys[0] + lead
    corpus_order = np.lexsort(sort_keys)
    corpus_rank = np.cumsum(
        mark_run_starts(*[column[corpus_order] for column in sort_keys])
    )
    lead = lead[corpus_order]
    num_windows = num_windows[corpus_order]
    suffix_ranks = [np.argsort(order)[corpus_order] for order, _ in (forward, backward)]

    duplicate_mask, first_mask = np.zeros(
        (2, len(passages), length - seed_len + 1), bool
    )
    for anchor_offset in range(length - seed_len + 1):
        rows = np.flatnonzero(
            (anchor_offset <= lead) & (anchor_offset > lead - num_windows)
        )
        forward_ids = np.cumsum(forward[1] < length - anchor_offset)[
            suffix_ranks[0][rows]
        ]
        backward_ids = np.cumsum(backward[1] < anchor_offset)[suffix_ranks[1][rows]]
        _, first_indices, group_ids = np.unique(
            forward_ids << 32 | backward_ids, return_index=True, return_inverse=True
        )
        is_duplicate = corpus_rank[rows] > corpus_rank[rows[first_indices]][group_ids]
        window_indices = corpus_order[rows], lead[rows] - anchor_offset
        duplicate_mask[window_indices], first_mask[window_indices] = (
            is_duplicate,
            ~is_duplicate,
        )
    return duplicate_mask, first_mask


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans per group; return sorted (group id, start, end) arrays."""
    offsets = group_ids.astype(np.int64) << 32
    starts = np.sort(offsets + starts)
    ends = np.sort(offsets + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts % (1 << 32), ends % (1 << 32)
