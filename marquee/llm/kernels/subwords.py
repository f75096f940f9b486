"""A bag-of-subwords classifier: mean-pooled embeddings and a linear softmax (Joulin et al., 2017).

Subwords are the byte n-grams (n = 2 to 4) of a word, including the space on either side of it.
Texts must start and end with a space so that no subword crosses a text boundary.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marquee.llm.kernels.batches import to_byte_buffer

BUCKET_BITS = 18
# Hash bucket reserved for positions with no subword. Its embedding is always zero.
NULL_SUBWORD_ID = 0
_BYTES_PER_CHUNK = 1 << 15
_BATCH_SIZE, _SUBWORDS_PER_EXAMPLE = 16, 64


def iter_subword_ids(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, subword ids) per chunk, with a row per n-gram size and a column per byte."""
    for start in range(0, len(data), _BYTES_PER_CHUNK):
        chunk_size = min(_BYTES_PER_CHUNK, len(data) - start)
        chunk = np.pad(data[start : start + chunk_size + 3], (0, 3))[: chunk_size + 3]
        is_ascii_letter = (chunk | 32) - np.uint8(ord("a")) < 26
        letters = ((chunk | 32) * is_ascii_letter + chunk * (chunk > 127)).astype(
            np.uint32
        )
        first, second, third, fourth = (
            letters[shift : shift + chunk_size] for shift in range(4)
        )
        bigrams = first | second << 8
        trigrams = (bigrams | third << 16 | 1 << 24) * (second > 0)
        fourgrams = (bigrams | third << 16 | fourth << 24) * (
            (second > 0) & (third > 0)
        )
        # Fibonacci hashing (multiplicative hashing by the golden ratio).
        hashes = np.stack([bigrams, trigrams, fourgrams]) * np.uint32(0x9E3779B1)
        yield start, hashes >> 32 - BUCKET_BITS


def mean_pool_subwords(
    texts: pa.Array, embeddings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean subword embedding and the subword count of each text."""
    data, offsets = to_byte_buffer(texts)
    sums = np.zeros((len(texts), embeddings.shape[1]))
    counts = np.zeros(len(texts), np.int64)
    for start, ids in iter_subword_ids(data):
        first_row, last_row = (
            np.searchsorted(offsets, [start, start + ids.shape[1] - 1], side="right")
            - 1
        )
        rows = slice(first_row, last_row + 1)
        row_starts = np.maximum(offsets[rows] - start, 0)
        sums[rows] += np.add.reduceat(
            embeddings.take(ids, axis=0).sum(axis=0), row_starts, dtype=np.float64
        )
        counts[rows] += np.add.reduceat(
            (ids != NULL_SUBWORD_ID).sum(axis=0, dtype=np.int32), row_starts
        )
    return sums / np.maximum(counts, 1)[:, None], counts


def sample_subwords(text: bytes, num_samples: int, seed: int) -> np.ndarray:
    """Sample subword ids uniformly from the whole text, so their mean embedding is unbiased."""
    chunks = iter_subword_ids(np.frombuffer(text, np.uint8))
    ids = np.concatenate(
        [chunk_ids[chunk_ids != NULL_SUBWORD_ID] for _, chunk_ids in chunks]
    )
    return (
        np.random.default_rng(seed % (1 << 64))
        .choice(ids, num_samples)
        .astype(np.int32)
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def train(
    examples: np.ndarray,
    labels: np.ndarray,
    dimension: int,
    num_steps: int,
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit (embeddings, output weights) using SGD with linear learning rate decay.

    Each row of `examples` holds subword ids from one text. Each step uses only a small sample of
    them, so the model also learns to classify short texts. Classes are sampled with equal
    probability.
    """
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    embeddings = np.zeros((1 << BUCKET_BITS, dimension), np.float32)
    weights = rng.normal(size=(dimension, len(class_counts))).astype(np.float32)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    for step, rows in enumerate(
        rng.choice(len(labels), (num_steps, _BATCH_SIZE), p=sample_probs)
    ):
        columns = rng.integers(
            examples.shape[1], size=(_BATCH_SIZE, _SUBWORDS_PER_EXAMPLE)
        )
        ids = examples[rows[:, None], columns]
        hidden = embeddings[ids].mean(axis=1)
        logit_grads = np.exp(log_softmax(hidden @ weights))
        logit_grads[np.arange(_BATCH_SIZE), labels[rows]] -= 1
        logit_grads *= learning_rate * (1 - step / num_steps)
        embedding_grads = np.repeat(
            logit_grads @ weights.T / ids.shape[1], ids.shape[1], axis=0
        )
        flat_indices = ids.reshape(-1, 1) * dimension + np.arange(dimension)
        np.subtract.at(
            embeddings.reshape(-1),
            flat_indices.reshape(-1),
            embedding_grads.reshape(-1),
        )
        weights -= hidden.T @ logit_grads
    return embeddings, weights
