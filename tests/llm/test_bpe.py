"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from functools import partial
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm import bpe, queries
from marquee.llm.corpus import resolve_tokenizer_path
from marquee.llm.kernels.merge_tree import MergeRules
from marquee.llm.kernels.words import WordCache
from tests.llm.support import random_text
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows

FRAGMENTS = [*"  \n\t.,'sS1é日  　\x85\x1c", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.load(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def assert_same_ids(vocabulary, library):
    encode_words = partial(bpe._encode_words, vocabulary, MergeRules(vocabulary.merges))

    def compare(texts: list[str]) -> None:
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            WordCache(encode_words).encode(pa.array(texts, pa.string())).to_pylist()
            == expected
        )

    return compare


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_encode_matches_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_ties_merge_leftmost_first_across_word_lengths(assert_same_ids):
    lengths = [*range(1, 20), 127, 128, 255, 256, 257, 1000]
    assert_same_ids(
        [unit * length for unit in ("a", "ab", "=", " ", "é") for length in lengths]
    )


def test_encodes_very_long_word(assert_same_ids):
    assert_same_ids([random_text(0, 20_000).replace(" ", "")])


def test_decode_matches_reference(spark, vocabulary, library):
    id_lists = [
        [],
        [50256],
        [127],
        [172, 253, 64],
        [64, 99_999, 65],
        list(range(0, 50_257, 7)),
    ]
    df = create_dataframe(
        spark, "n int, ids array<int>", enumerate([*id_lists, None, [None, -1, 64]])
    )
    decoded = [text for _, _, text in to_sorted_rows(bpe.decode(df, vocabulary))]
    assert decoded == [
        *library.decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(resolve_tokenizer_path(queries.PACKING_TOKENIZER))


def test_round_trip_query_returns_digests_without_shuffle(
    spark, sample_dir, documents, library
):
    expected = []
    for doc_id, text in to_sorted_rows(documents.select("doc_id", "text")):
        ids = library.encode(text, add_special_tokens=False).ids
        digests = [
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    result = queries.token_round_trip(spark, sample_dir)
    assert to_sorted_rows(result) == expected
    plan = get_physical_plan(result)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
