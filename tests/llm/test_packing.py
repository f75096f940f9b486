"""Test sequence packing against the tokenizers library and a reference Karmarkar-Karp algorithm."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import queries
from marquee.llm.corpus import resolve_tokenizer_path
from marquee.llm.frames import store
from marquee.llm.kernels.differencing import pack_bins, karmarkar_karp_partition
from marquee.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import DOCS_SCHEMA, create_docs_df
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def _sequence_lengths(pieces: list) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == length_by_sequence[piece.sequence_id] and piece.length > 0
        )
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


def test_karmarkar_karp_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(karmarkar_karp_partition(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(karmarkar_karp_partition(sizes, 3), sizes)) == [8, 11, 11]


@pytest.mark.parametrize("count", [1, 2, 5, 17])
def test_karmarkar_karp_matches_reference_implementation(count):
    sizes = Random(count).sample(range(1, 10**9), 60)
    subset_sums = [[0] * (count - 1) + [size] for size in sizes]
    while len(subset_sums) > 1:
        subset_sums.sort(key=lambda sums: sums[-1] - sums[0])
        subset_sums.append(
            sorted(map(sum, zip(subset_sums.pop(), reversed(subset_sums.pop()))))
        )
    assert (
        sorted(np.bincount(karmarkar_karp_partition(sizes, count), sizes))
        == subset_sums[0]
    )


def test_pack_bins_adds_bins_until_none_overflow():
    assert sorted(pack_bins(np.array([6, 6, 6]), capacity=10)) == [0, 1, 2]


@given(st.lists(st.integers(1, 32)))
def test_no_bin_is_empty_or_over_capacity(sizes):
    bin_totals = np.bincount(pack_bins(np.array(sizes, int), 32), sizes)
    assert ((bin_totals > 0) & (bin_totals <= 32)).all()


def test_packing_handles_null_ids_duplicate_ids_and_empty_input(spark, path):
    docs_df = create_dataframe(spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    assert to_sorted_rows(pack_documents(docs_df, path).select("doc_id", "length")) == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    assert pack_documents(create_docs_df(spark, []), path).isEmpty()


def test_query_packs_with_low_padding_and_no_shuffle(
    spark, sample_dir, documents, ids_of
):
    result_df = queries.packed_sequences(spark, sample_dir)
    pieces = result_df.collect()
    token_ids = {row.doc_id: ids_of(row.text) for row in documents.collect()}
    for piece in pieces:
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
    lengths = _sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert (
        sum(map(len, token_ids.values())) == sum(lengths) > 0.98 * 2048 * len(lengths)
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("text", "padding"), [(None, 0), ("a a", 5), ("a a a", 0), ("a " * 6, 1)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, path, ids_of, text, padding
):
    pieces_df = pack_documents(
        create_dataframe(spark, DOCS_SCHEMA, [(None, text)]),
        path,
        capacity=8,
        max_piece=8,
    )
    (row,) = assemble_sequences(pieces_df, capacity=8, pad_id=9).collect()
    assert (row.input_ids, row.offsets, row.doc_ids) == (
        ids_of(text) + [9] * padding,
        [0],
        [None],
    )
