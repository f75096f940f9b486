"""Byte-level BPE encoding and decoding, with merges chosen by a segment tree."""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from marquee.llm.frames import to_valid_text, with_arrow_udf_columns
from marquee.llm.kernels.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
)
from marquee.llm.kernels.merge_tree import EMPTY_SLOT, MergeRules, apply_merges
from marquee.llm.kernels.words import WordCache

# A word matching this pattern is a single pre-token, so it can skip the pre-tokenizer.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: id-to-bytes and byte-to-id mappings, plus the merge rules."""

    tokens: list[bytes]
    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a `tokenizers` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in token_to_id.items()
        }
        tokens |= {id_: token.encode() for token, id_ in special_ids.items()}
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        return cls(
            tokens=[tokens.get(id_, b"") for id_ in range(max(tokens) + 1)],
            byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
            merges=np.int32(
                [
                    (token_to_id[a], token_to_id[b], token_to_id[a + b])
                    for a, b in merge_pairs
                ]
            ).reshape(-1, 3),
            special_ids=special_ids,
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into an `ids` column, replacing any existing column of that name.

    The ids match the `tokenizers` library: special tokens are not added, but any that appear
    literally in a text map to their ids. Null or empty text yields an empty list. Rows are encoded
    independently, so duplicates are preserved and there is no shuffle. Encoding a word of n bytes
    takes O(n log n) time, even for very long words.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(_make_encoder(vocabulary), batches):
            yield pa.StructArray.from_arrays([ids], ["ids"])

    return with_arrow_udf_columns(
        docs, encode_batches, "ids array<int>", to_valid_text(text_col)
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a `decoded` column, replacing any existing column of that name.

    Special tokens are included in the output. A null list is treated as empty, null and unknown ids
    are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in map(_make_decoder(vocabulary), batches):
            yield pa.StructArray.from_arrays([texts], ["decoded"])

    return with_arrow_udf_columns(df, decode_batches, "decoded string", col(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _make_decoder(vocabulary)
        for ids in map(_make_encoder(vocabulary), batches):
            yield pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    return with_arrow_udf_columns(
        docs,
        round_trip_batches,
        "ids array<int>, decoded string",
        to_valid_text(text_col),
    )


def _make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.ListArray]:
    return WordCache(
        partial(_encode_words, vocabulary, MergeRules(vocabulary.merges))
    ).encode


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.StringArray]:
    tokens = pa.array([*vocabulary.tokens, b""], pa.binary())
    unknown_id = len(vocabulary.tokens)

    def decode_batch(id_lists: pa.Array) -> pa.StringArray:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(unknown_id))
        data, byte_offsets = to_byte_buffer(
            tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        )
        row_offsets = sizes_to_offsets(
            np.asarray(pc.list_value_length(id_lists).fill_null(0))
        )
        raw_texts = from_byte_buffer(data, byte_offsets[row_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )

    return decode_batch


def _encode_words(
    vocabulary: Vocabulary, rules: MergeRules, words: pa.Array
) -> pa.ListArray:
    data, offsets = to_byte_buffer(words)
    symbols = vocabulary.byte_ids[data]
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        "(" + ("|".join(map(re.escape, special_tokens)) or "(?!)") + ")"
    )
    non_plain_indices = np.flatnonzero(
        pc.invert(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    for start, word in zip(
        offsets[non_plain_indices].tolist(), words.take(non_plain_indices).to_pylist()
    ):
        for part in special_pattern.split(word):
            end = start + len(part.encode())
            if part in vocabulary.special_ids:
                symbols[start], symbols[start + 1 : end] = (
                    vocabulary.special_ids[part],
                    EMPTY_SLOT,
                )
            else:
                sizes = (
                    len(piece) for piece, _ in pre_tokenizer.pre_tokenize_str(part)
                )
                is_boundary[list(accumulate(sizes, initial=start))] = True
            start = end
    apply_merges(symbols, np.flatnonzero(is_boundary), rules)
    is_token = symbols != EMPTY_SLOT
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_token)[offsets], symbols[is_token]
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    fallback_code_points = count(256)
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
