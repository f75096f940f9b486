"""Top-k search for a batch of queries against one size-bounded catalog shard.

Movies are sorted by id, so breaking ties by position favors the lowest id.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marquee.kernels.arrays import find_member_indices, to_matrix

POOL_FIELDS = ["movie_id", "score", "similarity"]

# Number of scores computed per tile; small enough to fit in the CPU cache.
_TILE_CELLS = 1 << 17
# Number of movie vectors scored between early-termination checks.
_SCAN_BLOCK_SIZE = 512
# Prune the candidates after this many blocks to bound memory and raise the score threshold.
_BLOCKS_PER_PRUNE = 16


def top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top k scores, best first; lower index wins ties."""
    k = min(k, scores.shape[1])
    width = scores.shape[1]
    # Any k columns give a lower bound on the k-th best score; block maxima give a tight one.
    block_starts = np.arange(0, width, max(1, width // (8 * k)))
    threshold = np.sort(np.maximum.reduceat(scores, block_starts, axis=1), axis=1)[
        :, [-k]
    ]
    ties = np.flatnonzero(scores == threshold)
    row_starts = np.searchsorted(ties, np.arange(len(scores)) * width)
    first_ties = ties[np.minimum(row_starts[:, None] + np.arange(k), len(ties) - 1)]
    rows, columns = np.divmod(
        np.union1d(np.flatnonzero(scores > threshold), first_ties), width
    )
    return columns[_top_k_per_row(rows, columns, scores[rows, columns], k)]


def _top_k_per_row(
    rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return a matrix of indices of each row's top k entries. Every row must have at least k."""
    counts = np.bincount(rows)
    starts = np.cumsum(counts) - counts
    return np.lexsort((columns, -scores, rows))[starts[:, None] + np.arange(k)]


class VectorIndex:
    """Maximum inner product search over the `features` column.

    Movies are scanned in descending norm order. By the Cauchy-Schwarz inequality, a user's scan can
    stop once |user| * |movie| falls below their k-th best score.

    The scan runs in float32 and only generates candidates, with a margin for rounding error.
    """

    def __init__(self, catalog: pa.Table):
        vectors = to_matrix(catalog["features"])
        norms = np.linalg.norm(vectors, axis=1)
        self.factors = np.ascontiguousarray(vectors.T)
        self.by_norm = np.argsort(-norms, kind="stable")
        self.scale = norms.max() or 1.0
        self.scaled = (vectors[self.by_norm] / self.scale).astype(np.float32)
        self.reach = norms[self.by_norm] / self.scale
        self.margin = (len(self.factors) + 4) * np.finfo(np.float32).eps

    def best(self, queries: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        users = to_matrix(queries["features"])
        block_size = max(k, _SCAN_BLOCK_SIZE)
        results = [
            self._scan(users[rows], k, block_size)
            for rows in _tile_slices(len(users), block_size)
        ]
        return tuple(map(np.vstack, zip(*results)))

    def _scan(
        self, users: np.ndarray, k: int, block_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        norms = np.linalg.norm(users, axis=1)
        active = np.flatnonzero(norms > 0)
        zero_rows = np.flatnonzero(norms == 0)
        unit_vectors = (users[active] / norms[active, None]).astype(np.float32)
        # A zero vector scores all movies equally, so assign it the lowest ids without scanning.
        candidates = [(np.repeat(zero_rows, k), np.tile(np.arange(k), len(zero_rows)))]
        threshold = (
            np.sort(unit_vectors @ self.scaled[:block_size].T, axis=1)[:, -k]
            - self.margin
        )
        for start in range(0, len(self.scaled), block_size):
            can_improve = (self.reach[start] >= threshold) | (start == 0)
            active = active[can_improve]
            unit_vectors = unit_vectors[can_improve]
            threshold = threshold[can_improve]
            if not len(active):
                break
            approx_scores = unit_vectors @ self.scaled[start : start + block_size].T
            rows, columns = np.divmod(
                np.flatnonzero(approx_scores >= threshold[:, None]),
                approx_scores.shape[1],
            )
            candidates.append((active[rows], self.by_norm[start + columns]))
            if len(candidates) > _BLOCKS_PER_PRUNE:
                positions, scores = self._cut(users, candidates, k)
                candidates = [(np.repeat(np.arange(len(users)), k), positions.ravel())]
                threshold = (
                    np.float32(scores[active, -1] / norms[active] / self.scale)
                    - self.margin
                )
        return self._cut(users, candidates, k)

    def _cut(
        self, users: np.ndarray, candidates: list, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, movies = map(np.concatenate, zip(*candidates))
        # BLAS does not guarantee summation order. A fixed order makes equal vectors tie exactly.
        scores = np.zeros(len(rows))
        for user_values, movie_values in zip(users.T, self.factors):
            scores += user_values[rows] * movie_values[movies]
        top_indices = _top_k_per_row(rows, movies, scores, k)
        return movies[top_indices], scores[top_indices]


class HybridIndex(VectorIndex):
    """Vector index that also computes Jaccard similarity for movies that have `tokens`."""

    def __init__(self, catalog: pa.Table):
        super().__init__(catalog)
        self.vocabulary = pc.unique(pc.list_flatten(catalog["tokens"]))
        movies, tokens = find_member_indices(catalog["tokens"], self.vocabulary)
        offsets = np.searchsorted(movies, np.arange(len(catalog) + 1))
        self.tokens = pa.ListArray.from_arrays(offsets, tokens)
        self.is_unknown = np.asarray(catalog["tokens"].is_null())

    def similarities(
        self, queries: pa.RecordBatch, rows: np.ndarray, movies: np.ndarray
    ):
        """Return each (query, movie) pair's Jaccard similarity; null if movie `tokens` is null."""
        tokens = self.tokens.take(movies)
        pair_indices = np.asarray(pc.list_parent_indices(tokens))
        stride = len(self.vocabulary)
        query_rows, query_tokens = find_member_indices(
            queries["tokens"], self.vocabulary
        )
        is_shared = np.isin(
            rows[pair_indices] * stride + tokens.values,
            query_rows * stride + query_tokens,
        )
        n_shared = np.bincount(pair_indices, is_shared, len(rows))
        union_sizes = (
            np.asarray(queries["n_tokens"])[rows] + np.diff(tokens.offsets) - n_shared
        )
        return pa.array(
            n_shared / np.maximum(union_sizes, 1), mask=self.is_unknown[movies]
        )


class JaccardIndex:
    """Inverted index for Jaccard similarity search over the `tokens` column.

    Queries must also provide `n_tokens`, the full size of their token set, and `signature`, a
    deduplication key that lets identical sets be scored only once.
    """

    def __init__(self, catalog: pa.Table):
        self.vocabulary = pc.unique(pc.list_flatten(catalog["tokens"]))
        movies, tokens = find_member_indices(catalog["tokens"], self.vocabulary)
        self.sizes = np.bincount(movies, minlength=len(catalog)).astype(np.float64)
        offsets = np.append(0, np.cumsum(np.bincount(tokens)))
        self.postings = pa.ListArray.from_arrays(
            offsets, movies[np.argsort(tokens, kind="stable")]
        )

    def similarities(
        self, queries: pa.RecordBatch
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield consecutive query slices, each with its scores against every movie."""
        rows, tokens = find_member_indices(queries["tokens"], self.vocabulary)
        query_sizes = np.maximum(np.asarray(queries["n_tokens"]), 1.0)
        for tile in _tile_slices(len(queries), len(self.sizes)):
            union_sizes = query_sizes[tile, None] + self.sizes
            flat_indices = self._matches(rows, tokens, tile)
            n_shared = np.bincount(flat_indices, minlength=union_sizes.size).reshape(
                union_sizes.shape
            )
            union_sizes -= n_shared
            yield tile, np.divide(n_shared, union_sizes, out=union_sizes)

    def best(self, queries: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.asarray(queries["signature"].dictionary_encode().indices)
        _, unique_rows, inverse = np.unique(
            codes, return_index=True, return_inverse=True
        )
        best_scores = np.empty((len(unique_rows), k))
        positions = np.empty_like(best_scores, dtype=int)
        for tile, scores in self.similarities(queries.take(unique_rows)):
            positions[tile] = top_k_columns(scores, k)
            best_scores[tile] = np.take_along_axis(scores, positions[tile], 1)
        return positions[inverse], best_scores[inverse]

    def _matches(self, rows: np.ndarray, tokens: np.ndarray, tile: slice) -> np.ndarray:
        """Return flat indices into a tile's query-by-movie matrix, one per shared token."""
        token_slice = slice(*np.searchsorted(rows, [tile.start, tile.stop]))
        movies = self.postings.take(tokens[token_slice])
        row_starts = (rows[token_slice] - tile.start) * len(self.sizes)
        return np.repeat(row_starts, np.diff(movies.offsets)) + np.asarray(
            movies.values
        )


def _tile_slices(n_rows: int, width: int) -> list[slice]:
    """Return row slices that split an `n_rows` by `width` matrix into cache-sized tiles."""
    height = max(1, _TILE_CELLS // width)
    return [slice(start, start + height) for start in range(0, n_rows, height)]


def _max_list_length(lists: pa.Array) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _search_top_k(
    batches: Iterable[pa.RecordBatch],
    catalog: pa.Table,
    make_index,
    length: int,
    pool: int | None,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, dict]]:
    """Yield (query tile, query row index of each result, result columns) for every tile."""
    if not len(catalog):
        return
    catalog = catalog.sort_by("movie_id")
    index = make_index(catalog)
    movie_ids = catalog["movie_id"].combine_chunks()

    def get_search_depth(queries: pa.RecordBatch) -> int:
        return min(pool or length + _max_list_length(queries["seen"]), len(movie_ids))

    for batch in batches:
        for tile in (
            batch[rows] for rows in _tile_slices(len(batch), get_search_depth(batch))
        ):
            positions, scores = index.best(tile, get_search_depth(tile))
            seen_rows, seen_positions = find_member_indices(tile["seen"], movie_ids)
            flat_indices = np.arange(len(tile))[:, None] * len(movie_ids) + positions
            is_unseen = ~np.isin(
                flat_indices, seen_rows * len(movie_ids) + seen_positions
            )
            ranks = is_unseen.cumsum(axis=1, dtype=np.int32)
            rows, columns = np.nonzero(is_unseen & (ranks <= length))
            results = {
                "rank": ranks[rows, columns],
                "movie_id": movie_ids.take(positions[rows, columns]),
                "score": scores[rows, columns],
                "pool_rank": (columns + 1).astype(np.int32),
            }
            if isinstance(index, HybridIndex):
                results["similarity"] = index.similarities(
                    tile, rows, positions[rows, columns]
                )
            yield tile, rows, results


def movies_per_query(
    batches: Iterable[pa.RecordBatch],
    catalog: pa.Table,
    make_index,
    carried: list[str],
    length: int,
    pool: int | None,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top movies not in `seen`, drawn from its top `pool` candidates if set."""
    for tile, rows, results in _search_top_k(
        batches, catalog, make_index, length, pool
    ):
        yield pa.record_batch(
            {name: tile[name].take(rows) for name in carried} | results
        )


def pool_per_query(
    batches: Iterable[pa.RecordBatch], catalog: pa.Table, carried: list[str], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the unseen movies among each query's top `size`, as a list of POOL_FIELDS structs."""
    for tile, rows, results in _search_top_k(batches, catalog, HybridIndex, size, size):
        entries = pa.record_batch(results).select(POOL_FIELDS).to_struct_array()
        offsets = np.searchsorted(rows, np.arange(len(tile) + 1))
        yield tile.select(carried).append_column(
            "pool", pa.ListArray.from_arrays(offsets, entries)
        )


def users_per_movie(
    batches: Iterable[pa.RecordBatch], catalog: pa.Table, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each movie's most similar users among those who share a token and have not seen it.

    Input batches must be sorted by `user_id`.
    """
    if not len(catalog):
        return
    index = JaccardIndex(catalog)
    movie_ids = catalog["movie_id"].combine_chunks()
    top_users = np.zeros((len(movie_ids), length), dtype=np.int64)
    top_scores = np.zeros((len(movie_ids), length))
    for batch in batches:
        user_ids = np.asarray(batch["user_id"])
        seen_rows, seen_movies = find_member_indices(batch["seen"], movie_ids)
        for tile, tile_scores in index.similarities(batch):
            start, stop = np.searchsorted(seen_rows, [tile.start, tile.stop])
            tile_scores[seen_rows[start:stop] - tile.start, seen_movies[start:stop]] = (
                0.0
            )
            # Earlier users win ties, so only a strictly higher score changes a movie's top k.
            to_update = np.flatnonzero(tile_scores.max(axis=0) > top_scores[:, -1])
            if len(to_update):
                candidate_users = np.hstack(
                    [top_users[to_update], np.tile(user_ids[tile], (len(to_update), 1))]
                )
                candidate_scores = np.hstack(
                    [top_scores[to_update], tile_scores.T[to_update]]
                )
                top_indices = top_k_columns(candidate_scores, length)
                top_users[to_update] = np.take_along_axis(
                    candidate_users, top_indices, 1
                )
                top_scores[to_update] = np.take_along_axis(
                    candidate_scores, top_indices, 1
                )
    rows, columns = np.nonzero(top_scores > 0)
    results = [
        movie_ids.take(rows),
        top_users[rows, columns],
        top_scores[rows, columns],
    ]
    yield pa.record_batch(results, names=["movie_id", "user_id", "score"])
