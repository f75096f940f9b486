"""Near-duplicate embedding detection using a binary-code prefilter and exact verification.

Exact duplicates are merged first, and each distinct vector is stored with its binary code and
correction factor. Vectors with the same label are then compared in tiles of bounded size. The codes
give an unbiased estimate of each cosine similarity, and a pair is recomputed in double precision
only if its upper confidence bound reaches the threshold. Tiles return link counts and a spanning
forest rather than the matching pairs.

Tiling replicates a vector once per block of its label. When it reduces replication, a label is
first bucketed by random-hyperplane LSH, with enough bands to stay within the same miss probability.
"""

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.components import label_components
from marquee.llm.frames import (
    id_or_content_hash,
    is_finite_vector,
    store,
    with_arrow_udf_columns,
)
from marquee.llm.groups import salted_join, aggregate_with_salts, replicate_into_tiles
from marquee.llm.kernels.batches import to_padded_matrix, to_byte_buffer
from marquee.llm.kernels.binary_codes import Quantizer, l2_normalize_rows
from marquee.llm.kernels.forest import union_edges
from marquee.operators.joins import lookup
from marquee.session import task_count

# Approximate number of vectors per block. A tile holds two blocks.
BLOCK_ROWS = 4096
_ROWS_PER_CHUNK = 256


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    risk: float = 1e-6,
    seed: int = 42,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Link and cluster same-label vectors whose cosine similarity is at least `threshold`.

    Returns one row per input row with vec_id, n_links (the number of other rows it links to),
    component_id (the minimum id in its connected component) and kept (whether vec_id equals
    component_id). Pairs below the threshold are never linked. Regardless of input size, a pair at
    the threshold is missed with probability at most `risk`, and more similar pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Vectors of different lengths are never linked. Repeated rows count as
    duplicates of each other, and null ids are filled in by `id_or_content_hash`. Other columns are
    ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < risk < 1):
        raise ValueError("threshold and risk must lie strictly between 0 and 1")
    matcher = _Screen(threshold, risk / 2, seed, BLOCK_ROWS)
    df = embeddings.select(
        id_or_content_hash(id_col, vector_col), label_col, vector_col
    )
    is_valid_vector = is_finite_vector("vector") & exists("vector", lambda x: x != 0)
    digest = struct(*[xxhash64(lit(salt), "label", "vector") for salt in range(2)])
    df = df.toDF("vec_id", "label", "vector").withColumn(
        "digest", when(col("label").isNotNull() & is_valid_vector, digest)
    )

    nodes = _quantize_nodes(df, matcher)
    tile_results = _compare_within_tiles(nodes, matcher)
    link_counts = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = nodes.select(
        "node", "digest", "first_id", "copies", "_salts"
    ).join(link_counts, "node", "left")
    components = label_components(
        nodes_with_counts, tile_results.select("node", "root")
    )
    component_id = coalesce("component_id", "vec_id")
    return salted_join(
        df.select("vec_id", "digest"), components, ["digest"], "vec_id"
    ).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _quantize_nodes(df: DataFrame, matcher: "_Screen") -> DataFrame:
    """Deduplicate valid vectors and add their binary codes, correction factors and LSH buckets."""
    distinct_vectors = aggregate_with_salts(
        df.filter(col("digest").isNotNull()),
        ["digest"],
        "vec_id",
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
        *[first(name).alias(name) for name in ("label", "vector")],
    )
    label_counts = store(df.groupBy("label").agg(count("*").alias("label_rows")))
    vectors_with_counts = lookup(store(distinct_vectors), label_counts, "label")

    def encode_batch(vectors: pa.Array, label_rows: pa.Array) -> pa.Array:
        return matcher.encode(vectors, np.asarray(label_rows))

    schema = "code binary, factor float, planes int, buckets array<bigint>"
    encoded_df = with_arrow_udf_columns(
        vectors_with_counts, encode_batch, schema, col("vector"), col("label_rows")
    )
    return store(encoded_df.withColumn("node", monotonically_increasing_id()))


def _compare_within_tiles(nodes: DataFrame, matcher: "_Screen") -> DataFrame:
    """Return the link count and spanning-forest root of each linked node, per tile."""
    bucket_keys = ["label", "dimension", "band", "bucket"]
    tile_keys = [*bucket_keys, "low_block", "high_block"]
    bucketed_df = nodes.select(
        *["label", "node", "copies", "vector", "code", "factor", "planes"],
        F.size("vector").alias("dimension"),
        posexplode("buckets").alias("band", "bucket"),
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return matcher.compare(tile)

    return store(
        replicate_into_tiles(bucketed_df, bucket_keys, "node", matcher.block_rows)
        .repartition(task_count(nodes.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(compare_tile, "node bigint, root bigint, links bigint")
    )


@dataclass
class _Screen:
    """Executor-side matcher. `risk` applies separately to LSH banding and the confidence bounds."""

    threshold: float
    risk: float
    seed: int
    block_rows: int
    _quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def banding(self, num_rows: int) -> tuple[int, int]:
        """Return the (bands, planes per band) that minimise replication for `num_rows` vectors."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        plans = [(1, 0)]
        plans += [
            (math.ceil(math.log(self.risk, 1 - collision_prob**n)), n)
            for n in range(1, 40)
        ]
        return min(
            plans,
            key=lambda plan: plan[0] * -(-num_rows // (self.block_rows << plan[1])),
        )

    def encode(self, vectors: pa.Array, label_rows: np.ndarray) -> pa.Array:
        sizes, size_indices = np.unique(label_rows, return_inverse=True)
        plans = np.array([self.banding(size) for size in sizes.tolist()])[size_indices]
        shapes = np.column_stack([pc.list_value_length(vectors), plans])
        results = [None] * len(vectors)
        for dimension, bands, planes in np.unique(shapes, axis=0).tolist():
            rows = np.flatnonzero((shapes == (dimension, bands, planes)).all(axis=1))
            unit_vectors = l2_normalize_rows(
                to_padded_matrix(vectors.take(rows), dimension)
            )
            encoded = *self._quantizer(dimension).encode(unit_vectors), self._buckets(
                unit_vectors, bands, planes
            )
            for row, code, factor, buckets in zip(rows, *encoded):
                results[row] = code.tobytes(), factor, planes, buckets
        fields = {"code": pa.binary(), "factor": pa.float32(), "planes": pa.int32()}
        return pa.array(results, pa.struct(fields | {"buckets": pa.list_(pa.int64())}))

    def compare(self, tile: pa.Table) -> pa.Table:
        tile_info = tile.drop_columns("label").slice(0, 1).to_pylist()[0]
        node_ids, copy_counts, factors, block_ids = (
            np.asarray(tile[name]) for name in ("node", "copies", "factor", "block")
        )
        left, right = (
            np.flatnonzero(block_ids == tile_info[side])
            for side in ("low_block", "high_block")
        )
        unit_vectors = l2_normalize_rows(
            to_padded_matrix(tile["vector"], tile_info["dimension"])
        )
        quantizer = self._quantizer(tile_info["dimension"])
        codes = to_byte_buffer(tile["code"].combine_chunks())[0].reshape(len(tile), -1)
        estimators = quantizer.estimators(codes, factors)
        rotated = quantizer.rotate(unit_vectors[right])
        min_estimates = self.threshold - quantizer.margins(
            factors, self.threshold, self.risk
        )
        earlier_buckets = self._buckets(
            unit_vectors, tile_info["band"], tile_info["planes"]
        ).T

        roots = np.arange(len(node_ids))
        link_counts = np.zeros(len(node_ids), np.int64)
        for rows in np.split(left, range(_ROWS_PER_CHUNK, len(left), _ROWS_PER_CHUNK)):
            is_candidate = estimators[rows] @ rotated.T >= min_estimates[rows, None]
            if tile_info["low_block"] == tile_info["high_block"]:
                is_candidate &= rows[:, None] < right
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            a, b = rows[row_mask], right[col_mask]
            is_linked = is_candidate[row_mask][:, col_mask] & (
                unit_vectors[a] @ unit_vectors[b].T >= self.threshold
            )
            # Count each pair only in the first band where it shares a bucket.
            for buckets in earlier_buckets:
                is_linked &= buckets[a, None] != buckets[b]
            link_counts[a] += is_linked @ copy_counts[b]
            link_counts[b] += copy_counts[a] @ is_linked
            endpoints = np.nonzero(is_linked & (roots[a, None] != roots[b]))
            union_edges(roots, a[endpoints[0]], b[endpoints[1]])
        return pa.table(
            {"node": node_ids, "root": node_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    def _buckets(self, unit_vectors: np.ndarray, bands: int, planes: int) -> np.ndarray:
        """Return each vector's LSH bucket (one bit per hyperplane) in the first `bands` bands."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1], planes])
        sign_bits = (
            unit_vectors @ rng.normal(size=(bands * planes, unit_vectors.shape[1])).T
            > 0
        )
        return sign_bits.reshape(len(unit_vectors), bands, planes) @ (
            1 << np.arange(planes)
        )

    def _quantizer(self, dimension: int) -> Quantizer:
        if dimension not in self._quantizers:
            self._quantizers[dimension] = Quantizer(dimension, self.seed)
        return self._quantizers[dimension]
