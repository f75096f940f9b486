"""SimHash near-duplicate detection using a grid join on per-segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments'
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints. Each point is replicated
to every integer grid cell within half the maximum distance. Two points can then be in range only if
they share a cell, so the exact Hamming distance is computed only for those candidate pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    explode,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from marquee.llm.components import label_components
from marquee.llm.frames import id_or_content_hash, store
from marquee.llm.groups import salted_join, aggregate_with_salts, replicate_into_tiles
from marquee.llm.kernels.batches import rebatch_by_key
from marquee.llm.kernels.forest import union_edges
from marquee.session import task_count

NUM_SEGMENTS = 16
# Cells with more fingerprints than this are split into tiles and compared across multiple tasks.
BLOCK_ROWS = 2048
HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components by their 64-bit SimHash fingerprints.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Returns one row per
    input row: doc_id, text_hash, fingerprint (a signed bigint) and component_id, the lowest doc_id
    in the cluster. Fingerprints are deduplicated before the join, which has no false negatives.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with too few words forms a
    single shingle; null or blank text has fingerprint zero, which is clustered like any other.
    Duplicate rows get the same result. Null ids are replaced as described in `id_or_content_hash`.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    fingerprinted = store(
        docs.select(
            id_or_content_hash(id_col, text_col).alias("doc_id"),
            xxhash64(text_col).alias("text_hash"),
            compute_fingerprints(col(text_col).cast("binary")).alias("node"),
        )
    )
    nodes = store(
        aggregate_with_salts(
            fingerprinted, ["node"], "doc_id", F.min("doc_id").alias("first_id")
        )
    )
    labels = label_components(
        nodes, build_near_duplicate_edges(nodes.select("node"), max_distance)
    )
    return salted_join(fingerprinted, labels, ["node"], "doc_id").select(
        "doc_id", "text_hash", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one copy of the lowest-id row in each `cluster_by_simhash` cluster, with all columns."""
    key_cols = ["doc_id", "text_hash"]
    clusters = cluster_by_simhash(docs, shingle_words, max_distance, id_col, text_col)
    representatives = clusters.filter(col("doc_id") == col("component_id"))
    keyed = docs.select(
        id_or_content_hash(id_col, text_col), xxhash64(text_col), struct("*")
    )
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    return (
        keyed.toDF(*key_cols, "row")
        .join(representatives, key_cols, "left_semi")
        .withColumn("copy", row_number)
        .filter(col("copy") == 1)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)


def build_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct fingerprints (`node`) that preserve near-pair connectivity."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids = np.asarray(batch["tile"])
            node_ids = np.asarray(batch["node"])
            bits = node_ids.view(np.uint64)
            tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
            roots = np.arange(len(node_ids))
            left = np.arange(len(node_ids))
            offset = 1
            while len(left := left[left + offset < tile_ends[left]]):
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                union_edges(roots, matches, matches + offset)
                offset += 1
            is_non_root = node_ids[roots] != node_ids
            yield pa.record_batch(
                {"node": node_ids[is_non_root], "root": node_ids[roots[is_non_root]]}
            )

    entries = nodes.select(
        "node", _grid_cell_id(col("node"), max_distance).alias("point")
    )
    entries = entries.withColumn("step", explode(lit(_neighbour_offsets(max_distance))))
    entries = entries.select("node", (col("point") + col("step")).alias("cell"))
    return (
        replicate_into_tiles(entries, ["cell"], "node", BLOCK_ROWS)
        .select(xxhash64("cell", "low_block", "high_block").alias("tile"), "node")
        .repartition(task_count(nodes.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(verify_candidates, "node bigint, root bigint")
    )


def _search_radius(max_distance: int) -> int:
    return -(-max_distance // 2)


def _grid_strides(max_distance: int) -> list[int]:
    """Return the cell id stride of each axis. The grid is padded by the search radius."""
    axis_size = 64 // NUM_SEGMENTS + 1 + 2 * _search_radius(max_distance)
    return [axis_size**axis for axis in range(NUM_SEGMENTS)]


def _grid_cell_id(bits: Column, max_distance: int) -> Column:
    width = 64 // NUM_SEGMENTS
    segments = [
        shiftright(bits, shift).bitwiseAND((1 << width) - 1)
        for shift in range(0, 64, width)
    ]
    counts = [bit_count(segment).cast("bigint") for segment in segments]
    return sum(
        count * stride for count, stride in zip(counts, _grid_strides(max_distance))
    )


def _neighbour_offsets(max_distance: int) -> np.ndarray:
    """Return the cell id offsets of all cells within half of `max_distance`, rounded up."""
    offsets, strides = {0}, _grid_strides(max_distance)
    for _ in range(_search_radius(max_distance)):
        offsets |= {
            offset + sign * stride
            for offset in offsets
            for stride in strides
            for sign in (1, -1)
        }
    return np.array(sorted(offsets), np.int64)
