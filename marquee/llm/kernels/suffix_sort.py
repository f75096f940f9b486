"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Suffixes are the rows of a byte matrix, truncated to the longest match length of interest. Multikey
quicksort orders them up to a shallow depth. Each group that is still tied shares a long prefix and
is sorted with a blind trie, which branches only on the bytes where its members differ.
"""

import numpy as np

from marquee.llm.kernels.batches import mark_run_starts

# Multikey quicksort compares this many bytes at a time, as a single word.
WORD_BYTES = 8


def deep_shallow_sort(
    suffixes: np.ndarray, buckets: np.ndarray, shallow_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of rows with the same bucket and return (suffix array, LCP array).

    The LCP array holds the length in bytes of the longest common prefix between each sorted suffix
    and its predecessor.
    """
    num_rows, width = suffixes.shape
    prefixes = np.zeros(
        (num_rows, -(-shallow_depth // WORD_BYTES) * WORD_BYTES), np.uint8
    )
    prefixes[:, : min(width, shallow_depth)] = suffixes[:, :shallow_depth]
    order, is_start = _multikey_quicksort(
        prefixes.view(">u8").astype(np.uint64), mark_run_starts(buckets)
    )

    # Skip groups of identical suffixes, since their trie would have only one leaf.
    needs_deep_sort = ~is_start & (_common_prefix_lengths(suffixes[order]) < width)
    group_offsets = [*np.flatnonzero(is_start).tolist(), num_rows]
    data = suffixes.tobytes()
    for group in np.unique(np.cumsum(is_start)[needs_deep_sort] - 1).tolist():
        members = order[group_offsets[group] : group_offsets[group + 1]]
        trie = BlindTrie()
        for row in members.tolist():
            trie.insert(data[row * width : (row + 1) * width], row)
        members[:] = trie.rows()
    return order, _common_prefix_lengths(suffixes[order])


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = rows[1:] != rows[:-1]
    return is_mismatch.argmax(axis=1)


def _multikey_quicksort(
    words: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ranges marked by `is_start`; return the order and a mask of tie group starts.

    Each iteration applies a three-way partition around a random pivot to all unsorted ranges at
    once. Only rows equal to the pivot advance to the next word.
    """
    num_rows, max_depth = words.shape
    order = np.arange(num_rows)
    positions = np.arange(num_rows)
    depth = np.zeros(num_rows, np.int64)
    is_start = np.append(is_start, True)
    rng = np.random.default_rng(0)
    while (
        is_active := (depth < max_depth)
        & ~(is_start[positions] & is_start[positions + 1])
    ).any():
        positions = positions[is_active]
        depth = depth[is_active]
        starts = np.flatnonzero(is_start[positions])
        range_ids = np.cumsum(is_start[positions]) - 1
        keys = words[order[positions], depth]
        pivots = keys[rng.integers(starts, np.append(starts[1:], len(positions)))][
            range_ids
        ]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        permutation = np.argsort(partition_ids, kind="stable")
        order[positions], partition_ids = (
            order[positions[permutation]],
            partition_ids[permutation],
        )
        is_start[positions] = mark_run_starts(partition_ids)
        depth = depth + (partition_ids % 3 == 1)
    return order, is_start[:-1]


class BlindTrie:
    """A compacted trie of equal-length strings whose internal nodes store only branch points.

    An internal node is (depth, {byte: child}) and a leaf is (string, [rows]).
    """

    def __init__(self):
        self._top = {}

    def insert(self, string: bytes, row: int) -> None:
        # Descend to a leaf, comparing only the branching bytes. No other leaf shares a longer prefix.
        label, payload = self._top.setdefault(0, (string, []))
        while isinstance(payload, dict):
            label, payload = payload.get(string[label]) or next(iter(payload.values()))
        if label == string:
            payload.append(row)
            return
        differing_bits = int.from_bytes(label) ^ int.from_bytes(string)
        depth = (8 * len(string) - differing_bits.bit_length()) // 8

        siblings, byte = self._top, 0
        while byte in siblings:
            node = siblings[byte]
            if isinstance(node[1], list) or node[0] > depth:
                node = siblings[byte] = (depth, {label[depth]: node})
            siblings, byte = node[1], string[node[0]]
        siblings[byte] = (string, [row])

    def rows(self) -> list[int]:
        """Return the row indices in lexicographic order of their strings."""
        sorted_rows, stack = [], list(self._top.values())
        while stack:
            _, payload = stack.pop()
            if isinstance(payload, dict):
                stack += [payload[byte] for byte in sorted(payload, reverse=True)]
            else:
                sorted_rows += payload
        return sorted_rows
