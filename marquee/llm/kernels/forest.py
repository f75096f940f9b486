"""Vectorized union-find on NumPy arrays."""

import numpy as np


def flatten(parents: np.ndarray) -> np.ndarray:
    """Return the root of each node in a parent-pointer forest, using pointer jumping."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a flattened forest in place. Each component's root is its smallest node id."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        roots[:] = flatten(roots)
