"""Test suffix-array deduplication against a brute-force sliding-window implementation."""

import os
import re
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries
from marquee.llm.kernels.suffix_sort import BlindTrie, deep_shallow_sort
from marquee.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.support import (
    DOCS_SCHEMA,
    create_docs_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows


def _brute_force_dedup(texts: list[str | None], length: int) -> list[tuple]:
    """Return a (removed spans, kept bytes) tuple for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes)
        )
    return results


def _assert_matches_brute_force(spark, texts: list[str | None], length: int) -> None:
    rows = remove_duplicate_substrings(create_docs_df(spark, texts), length).collect()
    actual = [(row.removed_spans, row.kept_bytes) for row in sorted(rows)]
    assert actual == _brute_force_dedup(texts, length)


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 128, 255]), min_size=4, max_size=4).map(bytes)
    )
)
def test_blind_trie_sort_is_stable(strings):
    trie = BlindTrie()
    for row_index, string in enumerate(strings):
        trie.insert(string, row_index)
    assert trie.rows() == sorted(range(len(strings)), key=strings.__getitem__)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\xff", b"abababab" * 2])),
    st.integers(1, 30),
)
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(parts, shallow_depth):
    text = np.frombuffer(b"".join(parts) + bytes(24), np.uint8)
    suffixes = np.lib.stride_tricks.sliding_window_view(text, 24)
    suffix_array, lcp = deep_shallow_sort(
        suffixes, np.zeros(len(suffixes)), shallow_depth
    )
    sorted_suffixes = sorted(map(bytes, suffixes))
    assert list(map(bytes, suffixes[suffix_array])) == sorted_suffixes
    assert lcp.tolist() == [
        0,
        *[len(os.path.commonprefix(pair)) for pair in pairwise(sorted_suffixes)],
    ]


def test_long_and_periodic_texts_match_brute_force(spark):
    long_text = random_text(0, 40_000)
    _assert_matches_brute_force(
        spark,
        [long_text, "=" * 30_000, long_text[70_000:150_000] + random_text(1, 99)],
        length=100,
    )


def test_dedup_respects_utf8_boundaries_and_preserves_other_columns(spark):
    body = random_text(0, 30)
    rows = [
        (1, f"é{body}é"),
        (1, f"é{body}é"),
        (2, f"<©{body}è>"),
        (3, None),
        (None, body),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows),
        "doc",
        "given_0",
        "spans",
        "kept_text",
    )
    result_df = remove_duplicate_substrings(docs_df)
    assert result_df.columns[-4:] == [
        "odd.`name",
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    assert to_sorted_rows(result_df.select("doc_id", "spans", "kept_text")) == [
        (None, "mine", ""),
        *[(1, "mine", f"é{body}é")] * 2,
        (2, "mine", "<>"),
        (3, "mine", None),
    ]


def test_different_texts_with_same_id_are_deduplicated_separately(spark):
    shared_text = random_text(0, 60)
    unique_text = random_text(1, 40)
    result_df = remove_duplicate_substrings(
        create_dataframe(
            spark, DOCS_SCHEMA, [(1, shared_text), (2, shared_text), (2, unique_text)]
        )
    )
    assert to_sorted_rows(result_df.select("doc_id", "kept_text")) == [
        (1, shared_text),
        (2, ""),
        (2, unique_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).collect() == []


def test_query_returns_digests_and_shuffles_texts_once(spark, sample_dir, documents):
    doc_ids, texts = zip(*to_sorted_rows(documents.select("doc_id", "text")))
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, _brute_force_dedup(texts, 100)
        )
        for n_bytes in [len(text.encode())]
    ]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result_df = queries.repeated_passages(spark, sample_dir)
        assert sorted(result_df.collect()) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(
        r"ReusedExchange .*\nOutput .* given_1#", get_physical_plan(result_df)
    )
