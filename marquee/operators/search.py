"""Top-k search between users and movies that emits only the top results.

Users stay distributed and the catalog is sent to their tasks. The catalog's size is estimated
first: up to `MAX_CATALOG_SHARD_BYTES` it is broadcast, and no candidates are shuffled. A larger
catalog is split into shards of that size, each (user block, shard) pair is scored in its own task,
and the per-shard top results are merged. Both strategies return the same rows.

A query may have a `seen` column listing movies to exclude from its results. Callers restrict that
array to movies in the catalog, which bounds its size regardless of how many ratings a user has.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.kernels.search import (
    POOL_FIELDS,
    HybridIndex,
    JaccardIndex,
    VectorIndex,
    movies_per_query,
    pool_per_query,
    users_per_movie,
)
from marquee.operators.joins import is_small
from marquee.operators.ranking import top_n
from marquee.session import task_count
from marquee.sources.storage import materialize

# Maximum amount of catalog data held by one task.
MAX_CATALOG_SHARD_BYTES = 64 << 20
# Number of queries that one task scores against a shard when the catalog is sharded.
QUERIES_PER_BLOCK = 200_000

_Kernel = Callable[[Iterable[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]
_QUERY_INPUT_COLUMNS = ("features", "tokens", "n_tokens", "signature", "seen")


def repartition_by_user(users: DataFrame) -> DataFrame:
    """Hash-partition users by id across all cores, so joins and searches can reuse the partitions.

    Spark skips the shuffle if the users are already cached with this partitioning.
    """
    return users.repartition(_scoring_task_count(users), "user_id")


def join_copartitioned(
    users: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows to users within the scoring partitions, so that no vector is shuffled twice."""
    copartitioned = other.repartition(_scoring_task_count(users), "user_id")
    # If the users are broadcast, the join inherits the other side's partitioning, which is the same.
    return repartition_by_user(users).join(copartitioned, "user_id", how)


def top_k_by_dot_product(
    queries: DataFrame,
    catalog: DataFrame,
    length: int,
    pool: int | None = None,
    is_spread: bool = False,
) -> DataFrame:
    """Return each query's top movies by the dot product of their `features`.

    The result has the query's passthrough columns, which must uniquely identify it, then rank,
    movie_id and score. If `pool` is set, only the query's top `pool` movies are considered,
    including seen ones, and `pool_rank` gives the rank among them. Set `is_spread` if the queries
    are already partitioned by `join_copartitioned`.
    """
    catalog = catalog.select("movie_id", "features")
    n_shards = _count_shards(catalog, 8 * F.size("features"))
    queries = _repartition_queries(queries, is_spread)
    return _search_top_k(queries, catalog, n_shards, VectorIndex, length, pool)


def candidate_pools_by_dot_product(
    queries: DataFrame, catalog: DataFrame, size: int, is_spread: bool = False
) -> DataFrame:
    """Return the unseen movies among each query's top `size` by dot product, one row per query.

    The result has the query's passthrough columns and `pool`, an array of (movie_id, score,
    similarity). `similarity` is the Jaccard similarity of the query's and the movie's `tokens`, or
    null if the movie's tokens are null.
    """
    catalog = catalog.select("movie_id", "features", "tokens")
    n_shards = _count_shards(
        catalog, 8 * F.size("features") + zeroifnull(_estimate_token_bytes())
    )
    queries = _with_token_count(_repartition_queries(queries, is_spread))
    key_columns = _carried(queries)
    if n_shards > 1:
        entries = _search_top_k(queries, catalog, n_shards, HybridIndex, size, size)
        return entries.groupBy(key_columns).agg(
            collect_list(struct(POOL_FIELDS)).alias("pool")
        )
    pool_ddl = "pool array<struct<movie_id: bigint, score: double, similarity: double>>"
    kernel = partial(pool_per_query, carried=key_columns, size=size)
    return _apply_kernel(queries, catalog, 1, kernel, _result_schema(queries, pool_ddl))


def top_k_by_jaccard(queries: DataFrame, catalog: DataFrame, length: int) -> DataFrame:
    """Return each query's top movies by Jaccard similarity of `tokens`, including zero scores.

    The result has the query's passthrough columns, then rank, movie_id and score. A query may omit
    tokens that no movie has, provided that `n_tokens` gives the full size of its set.
    """
    catalog = catalog.select("movie_id", "tokens")
    # Sorting makes identical token sets adjacent, so each task scores a set only once, without the
    # skew of shuffling by token set.
    sorted_queries = (
        _with_token_count(_repartition_queries(queries))
        .withColumn("signature", to_json(struct("tokens", "n_tokens")))
        .sortWithinPartitions(xxhash64("signature"))
    )
    n_shards = _count_shards(catalog, _estimate_token_bytes())
    return _search_top_k(
        sorted_queries, catalog, n_shards, JaccardIndex, length, pool=None
    )


def top_users_by_jaccard(
    users: DataFrame, catalog: DataFrame, length: int
) -> DataFrame:
    """Return each movie's top users by nonzero Jaccard score: (movie_id, rank, user_id, score)."""
    catalog = catalog.select("movie_id", "tokens")
    candidates = _apply_kernel(
        _with_token_count(_repartition_queries(users)).sortWithinPartitions("user_id"),
        catalog,
        _count_shards(catalog, _estimate_token_bytes()),
        partial(users_per_movie, length=length),
        StructType.fromDDL("movie_id bigint, user_id bigint, score double"),
    )
    ranked = top_n(candidates, ["movie_id"], [desc("score"), "user_id"], length)
    return ranked.select("movie_id", "rank", "user_id", "score")


def _carried(queries: DataFrame) -> list[str]:
    return [name for name in queries.columns if name not in _QUERY_INPUT_COLUMNS]


def _result_schema(queries: DataFrame, result_ddl: str) -> StructType:
    return StructType(
        [*queries.select(_carried(queries)).schema, *StructType.fromDDL(result_ddl)]
    )


def _repartition_queries(queries: DataFrame, is_spread: bool = False) -> DataFrame:
    """Repartition queries across all cores. Spark sizes tasks by bytes, but scoring is the cost."""
    if "seen" not in queries.columns:
        queries = queries.withColumn("seen", lit(None).cast("array<bigint>"))
    if is_spread:
        return queries
    return queries.repartition(
        _scoring_task_count(queries), xxhash64(*_carried(queries))
    )


def _scoring_task_count(queries: DataFrame) -> int:
    spark = queries.sparkSession
    return (
        spark.sparkContext.defaultParallelism
        if is_small(queries)
        else task_count(spark)
    )


def _with_token_count(queries: DataFrame) -> DataFrame:
    if "n_tokens" in queries.columns:
        return queries
    return queries.withColumn("n_tokens", F.size("tokens"))


def _estimate_token_bytes() -> Column:
    return octet_length(array_join("tokens", "")) + 16 * F.size("tokens")


def _count_shards(catalog: DataFrame, row_bytes: Column) -> int:
    """Compute the shard count from row sizes, since a small file may be very large in memory."""
    n_bytes = catalog.agg(F.sum(row_bytes + 32)).first()[0]
    return math.ceil((n_bytes or 1) / MAX_CATALOG_SHARD_BYTES)


def _search_top_k(
    queries: DataFrame,
    catalog: DataFrame,
    n_shards: int,
    make_index,
    length: int,
    pool: int | None,
) -> DataFrame:
    key_columns = _carried(queries)
    result_ddl = "rank int, movie_id bigint, score double, pool_rank int"
    if make_index is HybridIndex:
        result_ddl += ", similarity double"
    schema = _result_schema(queries, result_ddl)
    columns = [name for name in schema.names if pool or name != "pool_rank"]
    kernel = partial(
        movies_per_query, make_index=make_index, carried=key_columns, pool=pool
    )
    if n_shards == 1:
        return _apply_kernel(
            queries, catalog, 1, partial(kernel, length=length), schema
        ).select(columns)

    order = [desc("score"), "movie_id"]
    if pool:
        # The pool spans all shards, so seen movies can only be filtered out after merging them.
        unfiltered = queries.withColumn("seen", F.slice("seen", 1, 0))
        candidates = _apply_kernel(
            unfiltered, catalog, n_shards, partial(kernel, length=pool), schema
        )
        seen = queries.select(*key_columns, explode("seen").alias("movie_id"))
        candidates = (
            top_n(candidates, key_columns, order, pool)
            .withColumn("pool_rank", col("rank"))
            .join(seen, [*key_columns, "movie_id"], "left_anti")
        )
    else:
        candidates = _apply_kernel(
            queries, catalog, n_shards, partial(kernel, length=length), schema
        )
    return top_n(candidates, key_columns, order, length).select(columns)


def _apply_kernel(
    queries: DataFrame,
    catalog: DataFrame,
    n_shards: int,
    kernel: _Kernel,
    schema: StructType,
) -> DataFrame:
    """Apply the kernel so that each (query, movie) pair is covered exactly once."""
    catalog = catalog.withColumn("movie_id", col("movie_id").cast("bigint"))
    if n_shards == 1:
        broadcast_catalog = queries.sparkSession.sparkContext.broadcast(
            catalog.toArrow()
        )
        return queries.mapInArrow(
            lambda batches: kernel(batches, broadcast_catalog.value), schema
        )
    return _apply_kernel_sharded(
        materialize(queries), catalog, n_shards, kernel, schema
    )


def _apply_kernel_sharded(
    queries: DataFrame,
    catalog: DataFrame,
    n_shards: int,
    kernel: _Kernel,
    schema: StructType,
) -> DataFrame:
    keys = _carried(queries)
    min_blocks = task_count(queries.sparkSession) / n_shards
    n_blocks = math.ceil(max(queries.count() / QUERIES_PER_BLOCK, min_blocks))
    arrow_schema = to_arrow_schema(schema)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = kernel(
            block.sort_by([(key, "ascending") for key in keys]).to_batches(), shard
        )
        return pa.Table.from_batches(
            [batch.cast(arrow_schema) for batch in results], arrow_schema
        )

    def replicate_to_tasks(
        df: DataFrame, first_task: Column, count: int, stride: int
    ) -> GroupedData:
        task_ids = sequence(first_task, first_task + (count - 1) * stride, lit(stride))
        replicated = df.withColumn("_task", explode(task_ids))
        return replicated.repartitionById(n_blocks * n_shards, "_task").groupBy("_task")

    # Task `block * n_shards + shard` receives that query block and that catalog shard.
    block = pmod(F.hash(*keys), lit(n_blocks))
    shard = pmod(F.hash("movie_id"), lit(n_shards))
    return (
        replicate_to_tasks(queries, block * n_shards, count=n_shards, stride=1)
        .cogroup(replicate_to_tasks(catalog, shard, count=n_blocks, stride=n_shards))
        .applyInArrow(search_shard, schema)
    )
