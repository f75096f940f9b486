"""Exact top-k inner products by branch-and-bound over columns (de Vries et al., 2002)."""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

# Candidates per contiguous slab, sized so that a query batch's scores stay in the CPU cache.
SLAB_ROWS = 2048
_QUERIES_PER_BATCH = 32
_NUM_DIMENSION_BLOCKS = 4
# Approximate cost of gathering an unpruned pair's components, relative to a sequential scan.
_GATHER_COST = 16
# Bounds are relaxed by this fraction of the product of the norms to absorb rounding error.
_BOUND_TOLERANCE = 1e-9
_INT64_INFO = np.iinfo(np.int64)


def find_top_k_matches(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> np.ndarray:
    """Return (query id, id, score) columns for each query's top k candidates, excluding itself.

    All matrices hold integer values stored as doubles. Candidates arrive as (ids, vectors) chunks
    sorted by id, so one that ties with a query's current k-th score loses the tie-break. Only the
    top k are retained between chunks, and their rising threshold prunes more of each later chunk.
    """
    block_offsets = np.unique(
        np.linspace(0, queries.shape[1], _NUM_DIMENSION_BLOCKS + 1).astype(int)
    )
    # Process the largest-magnitude dimensions first to minimise the norm left after each block.
    dimension_order = np.argsort(-np.abs(queries).sum(axis=0), kind="stable")
    queries = queries.take(dimension_order, axis=1)
    query_norms = _suffix_norms(queries, block_offsets)
    starts = range(0, len(queries), _QUERIES_PER_BATCH)
    batches = [slice(start, start + _QUERIES_PER_BATCH) for start in starts]
    top_k_buffers = [_TopKBuffer(query_ids[batch], k) for batch in batches]
    for chunk_index, (ids, vectors) in enumerate(
        chunk for chunk in candidates if len(chunk[0])
    ):
        query_vectors = queries
        vectors = vectors.take(dimension_order, axis=1)
        candidate_norms = _suffix_norms(vectors, block_offsets)
        if query_norms.max() * candidate_norms.max() >= 2**53:
            query_vectors, vectors = map(np.frompyfunc(int, 1, 1), (queries, vectors))
        # Keep the first slab small, since nothing can be pruned until k scores are known.
        slab_offsets = [
            0,
            *range(SLAB_ROWS if chunk_index else 4 * k, len(ids), SLAB_ROWS),
            len(ids),
        ]
        for start, end in pairwise(slab_offsets):
            slab = ColumnarSlab(
                ids[start:end],
                vectors[start:end],
                candidate_norms[start:end],
                block_offsets,
            )
            for batch, top_k in zip(batches, top_k_buffers):
                top_k.admit(
                    slab.survivors(query_vectors[batch], query_norms[batch], top_k.bars)
                )
    return np.hstack([top_k.columns() for top_k in top_k_buffers])


class _TopKBuffer:
    """The running top k for a batch of queries, and the score thresholds (`bars`) to enter it."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self._query_ids = query_ids
        self._k = k
        self._best = np.empty((3, 0), np.int64)
        self.bars = np.full(len(query_ids), -np.inf)

    def admit(self, matches: np.ndarray) -> None:
        if matches.size:
            merged = np.hstack(
                [self._best, matches[:, matches[1] != self._query_ids[matches[0]]]]
            )
            query_idx, _, scores = merged = merged[
                :, np.lexsort((merged[1], ~merged[2], merged[0]))
            ]
            ranks = np.arange(1, len(query_idx) + 1) - np.searchsorted(
                query_idx, query_idx
            )
            self._best = merged[:, ranks <= self._k]
            self.bars[query_idx[ranks == self._k]] = scores[ranks == self._k] + 1.0

    def columns(self) -> np.ndarray:
        return np.vstack([self._query_ids[self._best[0]], self._best[1:]])


def _suffix_norms(vectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector's suffix starting at each block offset."""
    squared_norms = np.add.reduceat(vectors**2, block_offsets[:-1], axis=1)
    return np.sqrt(
        np.pad(squared_norms[:, ::-1].cumsum(axis=1)[:, ::-1], ((0, 0), (0, 1)))
    )


class ColumnarSlab:
    """Candidate vectors in columnar layout, with one contiguous row per dimension."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        suffix_norms: np.ndarray,
        block_offsets: np.ndarray,
    ):
        self._ids = ids
        self._columns = vectors.T.copy()
        self._mass = suffix_norms.T.copy()
        self._blocks = [slice(start, end) for start, end in pairwise(block_offsets)]

    def survivors(
        self, queries: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return (query index, id, score) rows including every pair that meets its threshold.

        Scores are accumulated block by block. After each block, a pair is pruned if its partial
        score plus the upper bound from the suffix norms is below the query's threshold. Once few
        pairs remain they are compacted, and only their components are read from then on.
        """
        thresholds = (
            thresholds - _BOUND_TOLERANCE * query_norms[:, 0] * self._mass[0].max()
        )
        blocks = enumerate(self._blocks, 1)
        partial_scores = 0
        for blocks_done, block in blocks:
            partial_scores += queries[:, block] @ self._columns[block]
            is_active = (
                partial_scores
                + np.outer(query_norms[:, blocks_done], self._mass[blocks_done])
                >= thresholds[:, None]
            )
            if _GATHER_COST * np.count_nonzero(is_active) < is_active.size:
                break
        query_idx, candidate_idx = np.divmod(np.flatnonzero(is_active), len(self._ids))
        partial_scores = partial_scores[query_idx, candidate_idx]
        for blocks_done, block in blocks:
            terms = queries.T[block].take(query_idx, axis=1) * self._columns[
                block
            ].take(candidate_idx, axis=1)
            partial_scores += terms.sum(axis=0)
            is_active = (
                partial_scores
                + query_norms[query_idx, blocks_done]
                * self._mass[blocks_done, candidate_idx]
                >= thresholds[query_idx]
            )
            query_idx = query_idx[is_active]
            candidate_idx = candidate_idx[is_active]
            partial_scores = partial_scores[is_active]
        scores = partial_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        return np.stack([query_idx, self._ids[candidate_idx], scores])
