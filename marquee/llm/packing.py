"""Sequence packing for training data, using Karmarkar-Karp multiway partitioning."""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from marquee.llm.frames import to_valid_text
from marquee.llm.kernels.batches import (
    sizes_to_offsets,
    from_byte_buffer,
    enumerate_runs,
    rebatch_by_bytes,
    to_byte_buffer,
)
from marquee.llm.kernels.differencing import pack_bins
from marquee.llm.kernels.words import WordCache

# Bytes of text per packing batch. This fills over a thousand sequences, so rounding waste is small.
POOL_BYTES = 8 << 20

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)
_TOKENIZER_PROBE_TEXT = (
    "It's a probe, of 12  words.\nAre they\n\nencoded alike, one by one? "
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_piece: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Each document is terminated with `eos_id`. It first fills as many full sequences as it can, and
    the remainder is split into pieces of at most `max_piece` tokens. These are bin-packed into a
    small number of nearly equal-length sequences. Smaller pieces reduce padding: on typical prose
    it is about 0.2% with the default, and 2.5% with `max_piece=capacity`, which never splits a
    document that fits in one sequence.

    Returns one row per piece: doc_id, start and length within the document, doc_tokens,
    sequence_id, offset within the sequence, and ids (token ids as little-endian uint32).
    Sequence ids are unique but not consecutive.

    Each partition is packed independently, batch by batch, so there is no shuffle; repartition
    first to mix sources. A null or empty text produces only the EOS token. Every row is packed,
    even if its id is null or duplicated. Other columns are ignored, and empty input gives an empty
    result.
    """
    if not 0 < max_piece <= capacity:
        raise ValueError("max_piece must be between 1 and the capacity")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_pretokenization(_load_tokenizer(tokenizer_json))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    pool_bytes = POOL_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_cache = _get_word_cache(broadcast_state.value)
        num_sequences = 0
        for batch in rebatch_by_bytes(batches, "text", pool_bytes):
            encoded = word_cache.encode(batch["text"])
            doc_offsets = np.asarray(encoded.offsets, np.int64)
            token_ids = np.insert(
                np.asarray(encoded.values), doc_offsets[1:], eos_id
            ).astype("<u4")
            doc_tokens = np.diff(doc_offsets) + 1
            rows, starts, lengths = _cut(doc_tokens, capacity, max_piece)
            sequence_ids, offsets = _assign_sequences(lengths, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "sequence_id": (batch["part"][0].as_py() << 32)
                    + num_sequences
                    + sequence_ids,
                    "offset": offsets,
                    "ids": from_byte_buffer(
                        token_ids.view(np.uint8), 4 * sizes_to_offsets(lengths)
                    ),
                }
            )
            num_sequences += int(sequence_ids.max()) + 1

    texts_df = docs.select(col(id_col).cast("bigint"), to_valid_text(text_col)).toDF(
        "doc_id", "text"
    )
    # Sort within partitions so that a retried task produces the same sequences.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text")
    return sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        pack_partition, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one training row per sequence.

    Returns sequence_id, input_ids, length (the token count before padding), and each piece's offset
    and document id in `offsets` and `doc_ids`, so that attention can be masked across pieces.
    Sequences are padded to `capacity` unless their length is a power of two, in which case they can
    be batched as is. Other columns are ignored, and empty input gives an empty result.
    """

    @arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        data, byte_offsets = to_byte_buffer(sequences)
        lengths = np.diff(byte_offsets) // 4
        padded_lengths = np.where(
            np.bitwise_count(lengths) == 1, lengths, np.maximum(lengths, capacity)
        )
        rows, positions = enumerate_runs(padded_lengths)
        token_ids = np.full(len(rows), pad_id, np.int32)
        token_ids[positions < lengths[rows]] = data.view("<u4")
        return pa.ListArray.from_arrays(sizes_to_offsets(padded_lengths), token_ids)

    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return sequences_df.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        "length",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def _cut(
    doc_tokens: np.ndarray, capacity: int, max_piece: int
) -> tuple[np.ndarray, ...]:
    """Split documents into pieces; return (document row, start, length) arrays in token order."""
    num_full, remainder = np.divmod(doc_tokens, capacity)
    rows, piece_index = enumerate_runs(num_full + -(-remainder // max_piece))
    remainder_index = piece_index - num_full[rows]
    max_lengths = np.where(remainder_index < 0, capacity, max_piece)
    starts = num_full[rows] * capacity + remainder_index * max_lengths
    return rows, starts, np.minimum(max_lengths, doc_tokens[rows] - starts)


def _assign_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and its offset within that sequence."""
    is_full = lengths == capacity
    sequence_ids = np.cumsum(is_full) - 1
    sequence_ids[~is_full] = is_full.sum() + pack_bins(lengths[~is_full], capacity)
    order = np.argsort(sequence_ids, kind="stable")
    global_offsets = sizes_to_offsets(lengths[order])
    offsets = np.empty_like(lengths)
    offsets[order] = (
        global_offsets[:-1]
        - global_offsets[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return sequence_ids, offsets


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _get_word_cache(state: dict) -> WordCache:
    """Get or create the word cache, stored in the broadcast value so workers reuse it across tasks."""
    if "words" not in state:
        state["words"] = WordCache(
            partial(_encode_words, _load_tokenizer(state["definition"]))
        )
    return state["words"]


def _encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> pa.ListArray:
    encoded = tokenizer.encode(
        words.to_pylist(), is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))


def _validate_pretokenization(tokenizer: Tokenizer) -> None:
    encoded_by_word = WordCache(partial(_encode_words, tokenizer)).encode(
        pa.array([_TOKENIZER_PROBE_TEXT])
    )
    if (
        encoded_by_word[0].as_py()
        != tokenizer.encode(_TOKENIZER_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            "The tokenizer must split at white space and punctuation before merging"
        )
