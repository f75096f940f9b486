"""Test SimHash clustering against reference fingerprints and a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from marquee.llm import queries
from marquee.llm.simhash import (
    drop_near_duplicates,
    build_near_duplicate_edges,
    cluster_by_simhash,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    reference_connected_components,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, to_sorted_rows


def _reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def _expected_clusters(texts: dict[int, str | None]) -> list[tuple]:
    fingerprints = {doc_id: _reference_simhash(text) for doc_id, text in texts.items()}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if _hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    return [
        (doc_id, fingerprints[doc_id], cluster_id)
        for doc_id, cluster_id in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    ]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_grid_join_preserves_connected_components(spark, max_distance):
    rng = Random(max_distance)
    fingerprints = {0, -1, -(2**63), 2**63 - 1, 0x0123456789ABCDEF}
    while len(fingerprints) < 200:
        flip_mask = sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    edges = to_sorted_rows(
        build_near_duplicate_edges(
            create_dataframe(spark, "node bigint", zip(fingerprints)), max_distance
        )
    )
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if _hamming_distance(*pair) <= max_distance
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (7, b),
        (None, c),
        (None, c),
        (8, None),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, [*rows, (10, "")]),
        "row",
        "copy",
        "text_hash",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in to_sorted_rows(deduplicated_df)] == [
        (None, c),
        (5, a),
        (7, b),
        (8, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(create_docs_df(spark, [])).isEmpty()


def test_query_formats_fingerprints_as_hex(spark, sample_dir, documents):
    clusters = _expected_clusters(
        dict(to_sorted_rows(documents.select("doc_id", "text")))
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ]
    assert to_sorted_rows(queries.simhash_duplicates(spark, sample_dir)) == expected
