"""Batch tokenization with a word-level cache, since most words in a corpus are duplicates."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from marquee.llm.kernels.batches import from_byte_buffer, to_byte_buffer

# The cache keeps the first words seen, which include the frequent ones. Others are re-encoded.
MAX_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 8192


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    Splits occur at the start of a whitespace run, and before a period or comma that follows a
    lowercase ASCII letter. Omitting a split is always safe, so none is made after a character that
    shares its UTF-8 lead byte with non-ASCII whitespace.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte, byte = data[:-1], data[1:]
    is_boundary[1:-1] = ((byte == ord(" ")) | (byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    follows_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary[1:-1] |= ((byte == ord(".")) | (byte == ord(","))) & follows_lowercase
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """Tokenizes texts word by word, caching the token id lists returned by `encode_words`."""

    def __init__(self, encode_words: Callable[[pa.StringArray], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = find_word_boundaries(data, text_offsets)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, from_byte_buffer(data, word_offsets)]
        ).dictionary_encode()
        words = dict_encoded.dictionary
        new_ids = [
            self._encode_words(words[start : start + _WORDS_PER_CALL].cast(pa.string()))
            for start in range(num_cached, len(words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = words[:MAX_CACHED_WORDS], ids[:MAX_CACHED_WORDS]
        ids_by_word = ids.take(dict_encoded.indices[num_cached:])
        token_offsets = np.asarray(ids_by_word.offsets)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(token_offsets, ids_by_word.values)
