"""Exact top-k inner product search by columnar branch-and-bound."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from marquee.llm.frames import is_finite_vector
from marquee.llm.kernels.batches import (
    to_padded_matrix,
    mark_run_starts,
    iter_key_groups,
    rebatch_by_key,
)
from marquee.llm.kernels.branch_and_bound import SLAB_ROWS, find_top_k_matches
from marquee.operators.ranking import top_n
from marquee.session import task_count

# Approximate number of vector components in the query block that a task holds in memory.
BLOCK_CELLS = 1 << 22
# Approximate maximum number of vector components in a candidate shard streamed against a block.
SHARD_CELLS = 1 << 26


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top k candidates by inner product, as (query_id, rank, vec_id, score).

    Each component x is quantized to floor(scale * x), so scores are exact integers, clamped to the
    bigint range. Ties are broken by lower vec_id, and a query never matches its own id. Candidate
    shards are streamed against query blocks, so neither side has to be small, and each
    (block, shard) pair emits only its local top k per query.

    Rows are dropped if their id or vector is null, or the vector has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sides = [
        side.select(col(id_col).cast("bigint"), vector_col)
        .toDF("id", "vector")
        .filter(col("id").isNotNull() & is_finite_vector("vector"))
        for side in (queries, candidates)
    ]
    shapes = [side.agg(count("*"), F.max(F.size("vector"))).first() for side in sides]
    counts, dims = zip(*shapes)
    dim = max(size or 1 for size in dims)
    n_tasks = task_count(queries.sparkSession)
    n_blocks = max(-(-counts[0] * dim // BLOCK_CELLS), 1)
    n_shards = max(-(-counts[1] * dim // SHARD_CELLS), 1)
    n_shards = max(n_shards, min(n_tasks // n_blocks, counts[1] // SLAB_ROWS))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_block, candidate_key = None, None
        for key, group in iter_key_groups(batches, "turn"):
            if key % 2 == 0:
                query_block = _quantize(pa.concat_batches(group), dim, scale)
                candidate_key = key + 1
            elif key == candidate_key:
                candidate_batches = (
                    _quantize(batch, dim, scale)
                    for batch in rebatch_by_key(group, "id")
                )
                columns = list(find_top_k_matches(*query_block, candidate_batches, k))
                yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])

    def with_group_key(side: int, block: Column, shard: Column) -> DataFrame:
        """Add the `turn` key, which sorts each (block, shard) pair's queries before its candidates."""
        assigned = sides[side].withColumn("block", block).withColumn("shard", shard)
        pair_id = col("block").cast("bigint") * n_shards + col("shard")
        return assigned.select("id", "vector", (2 * pair_id + side).alias("turn"))

    keyed_queries = with_group_key(
        0, _hash_bucket(n_blocks), _explode_buckets(n_shards)
    )
    keyed_candidates = with_group_key(
        1, _explode_buckets(n_blocks), _hash_bucket(n_shards)
    )
    local_top_k = (
        keyed_queries.union(keyed_candidates)
        .repartitionById(n_tasks, (shiftright("turn", 1) % n_tasks).cast("int"))
        .sortWithinPartitions("turn", "id")
        .mapInArrow(search_partition, "query_id bigint, vec_id bigint, score bigint")
    )
    ranked = top_n(local_top_k, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _hash_bucket(n_buckets: int) -> Column:
    return pmod(xxhash64("id"), lit(n_buckets))


def _explode_buckets(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _quantize(
    batch: pa.RecordBatch, dim: int, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest quantized vector of each."""
    ids = np.asarray(batch["id"])
    vectors = np.floor(scale * to_padded_matrix(batch["vector"], dim))
    tie_breakers = vectors.T[::-1] if len(np.unique(ids)) < len(ids) else ()
    order = np.lexsort((*tie_breakers, ids))
    first_indices = order[mark_run_starts(ids[order])]
    return ids[first_indices], vectors[first_indices]
