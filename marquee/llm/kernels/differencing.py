"""Balanced bin packing with the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

import numpy as np

from marquee.llm.kernels.forest import flatten


def karmarkar_karp_partition(sizes: Sequence[int], num_subsets: int) -> np.ndarray:
    """Split items into at most `num_subsets` subsets of nearly equal sum; return their subset ids.

    Each item starts as its own partial partition. The two partitions with the largest spread
    between their maximum and minimum subset sums are merged, pairing the largest subsets with the
    smallest, until one remains. A partition is a heap of its non-empty subsets, stored as
    (sum, representative item), so the cost of a merge scales with the smaller partition.
    """
    parents = list(range(len(sizes)))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_sum, subsets = heapq.heappop(partitions)
        _, _, other_max_sum, other_subsets = heapq.heappop(partitions)
        max_sum = max(max_sum, other_max_sum)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        smallest = [
            heapq.heappop(subsets)
            for _ in range(len(subsets) + len(other_subsets) - num_subsets)
        ]
        for subset_sum, item in sorted(other_subsets):
            if smallest:
                paired_sum, paired_item = smallest.pop()
                subset_sum, parents[paired_item] = subset_sum + paired_sum, item
            max_sum = max(max_sum, subset_sum)
            heapq.heappush(subsets, (subset_sum, item))
        spread = max_sum - (subsets[0][0] if len(subsets) == num_subsets else 0)
        heapq.heappush(partitions, (-spread, partition_id, max_sum, subsets))
    return np.unique(flatten(np.array(parents, np.int64)), return_inverse=True)[1]


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin index of each item. No item may be larger than `capacity`.

    Starts with the minimum number of bins that could hold the total size, then adds bins and
    repacks until no bin overflows.
    """
    num_bins, overflow = 0, int(sizes.sum())
    bin_ids = np.zeros(len(sizes), np.int64)
    while overflow:
        num_bins += -(-overflow // capacity)
        bin_ids = karmarkar_karp_partition(sizes.tolist(), num_bins)
        overflow = int(np.maximum(np.bincount(bin_ids, sizes) - capacity, 0).sum())
    return bin_ids
