"""Byte-pair encoding (BPE) merges using a tournament tree over the ranks of adjacent pairs.

Each piece of text is a row of slots that form a circular doubly linked list. A slot holds a symbol
or `EMPTY_SLOT`. Leaf i of the row's tree stores `rank * width + i` for the pair starting at slot i,
and each internal node stores the minimum of its children. The root therefore identifies the
leftmost lowest-ranked pair, and a merge updates only three leaves and their ancestors.
"""

import numpy as np
import pandas as pd

EMPTY_SLOT = -1
# Rows up to this width are merged in vectorized batches. Wider rows are too rare to benefit.
MAX_BATCHED_WIDTH = 256
_SLOTS_PER_BATCH = 1 << 16


class MergeRules:
    """BPE merge table built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        left, right, self.results = rules.astype(np.int64).T.copy()
        self.no_rank = len(rules)
        self._pairs = pd.Index(left << 32 | right)
        self._rank_by_pair = {
            pair: rank for rank, pair in enumerate(self._pairs.tolist())
        }

    def rank(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, self.no_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, self.no_rank, indices)


def apply_merges(symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules) -> None:
    """Apply BPE merges to each piece in place. A merged pair's right slot becomes `EMPTY_SLOT`."""
    lengths = np.diff(offsets)
    # Pad to a power of two above the length, so an empty slot always separates the list's two ends.
    widths = 1 << np.frexp(lengths)[1].astype(np.int64)
    for width in np.unique(widths[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(widths == width)
        batch_size = max(_SLOTS_PER_BATCH // width, 1)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            is_filled = np.arange(width) < lengths[batch, None]
            positions = (offsets[batch, None] + np.arange(width))[is_filled]
            rows = np.full(is_filled.shape, EMPTY_SLOT, np.int64)
            rows[is_filled] = symbols[positions]
            if width <= MAX_BATCHED_WIDTH:
                _merge_rows_batched(rows.reshape(-1), width, rules)
            else:
                rows[:] = [_merge_single_row(row, rules) for row in rows.tolist()]
            symbols[positions] = rows[is_filled]


def _build_tournament_trees(
    slots: np.ndarray, width: int, rules: MergeRules
) -> np.ndarray:
    """Return all rows' trees, concatenated. Each has its root at 1 and first leaf at `width`."""
    leaves = rules.ranks(slots, np.roll(slots, -1)).reshape(
        -1, width
    ) * width + np.arange(width)
    levels = [leaves]
    while levels[0].shape[1] > 1:
        levels.insert(0, np.minimum(levels[0][:, 0::2], levels[0][:, 1::2]))
    return np.hstack([levels[0], *levels]).reshape(-1)


def _merge_rows_batched(slots: np.ndarray, width: int, rules: MergeRules) -> None:
    trees = _build_tournament_trees(slots, width, rules)
    next_slot, prev_slot = (
        (np.arange(len(slots)) + step) & (width - 1) for step in (1, -1)
    )
    row_starts = np.arange(0, len(slots), width)
    while len(
        row_starts := row_starts[trees[2 * row_starts + 1] < rules.no_rank * width]
    ):
        tree_starts = 2 * row_starts
        rank, slot = np.divmod(trees[tree_starts + 1], width)
        left = prev_slot[row_starts + slot]
        removed = next_slot[row_starts + slot]
        right = next_slot[row_starts + removed]
        merged = rules.results[rank]
        slots[row_starts + slot], slots[row_starts + removed] = merged, EMPTY_SLOT
        next_slot[row_starts + slot], prev_slot[row_starts + right] = right, slot
        nodes = width + np.stack([left, slot, removed])
        trees[tree_starts + nodes[0]] = (
            rules.ranks(slots[row_starts + left], merged) * width + left
        )
        trees[tree_starts + nodes[1]] = (
            rules.ranks(merged, slots[row_starts + right]) * width + slot
        )
        trees[tree_starts + nodes[2]] = rules.no_rank * width
        for _ in range(width.bit_length() - 1):
            minima = np.minimum(
                trees[tree_starts + nodes], trees[tree_starts + (nodes ^ 1)]
            )
            nodes >>= 1
            trees[tree_starts + nodes] = minima


def _merge_single_row(slots: list[int], rules: MergeRules) -> list[int]:
    width = len(slots)
    tree = _build_tournament_trees(np.array(slots), width, rules).tolist()
    next_slot = [*range(1, width), 0]
    prev_slot = [width - 1, *range(width - 1)]

    def update_leaf(leaf: int, rank: int) -> None:
        node, value = width + leaf, rank * width + leaf
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    while tree[1] < rules.no_rank * width:
        rank, slot = divmod(tree[1], width)
        left, removed = prev_slot[slot], next_slot[slot]
        right = next_slot[removed]
        merged = int(rules.results[rank])
        slots[slot], slots[removed] = merged, EMPTY_SLOT
        next_slot[slot], prev_slot[right] = right, slot
        update_leaf(left, rules.rank(slots[left], merged))
        update_leaf(removed, rules.no_rank)
        update_leaf(slot, rules.rank(merged, slots[right]))
    return slots
