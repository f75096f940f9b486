"""A small character-level convolutional network that scores a string in its context.

Character embeddings pass through a convolution and ReLU. The max- and mean-pooled feature maps feed
a hidden layer, which produces a single logit.
"""

import string
from collections.abc import Iterable

import numpy as np

BEFORE, VALUE, AFTER = 32, 48, 8
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 48
_HIDDEN = 32
_TRAINING_BATCH, _SCORING_BATCH = 48, 512

Weights = dict[str, np.ndarray]


def encode_windows(
    findings: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (before, value, after) strings as windows, and return each window's finding index.

    A long value is split across multiple windows that share the same context. Each symbol is an
    ASCII code, plus 128 inside the value; 0 is padding.
    """
    rows, finding_indices = [], []
    for finding_index, (before, value, after) in enumerate(findings):
        last_start = max(len(value) - VALUE, 0)
        for start in [*range(0, last_start, VALUE), last_start]:
            value_chunk = value[start : start + VALUE].ljust(VALUE, "\0")
            rows.append(
                before[-BEFORE:].rjust(BEFORE, "\0") + value_chunk + after[:AFTER]
            )
            finding_indices.append(finding_index)
    window_size = BEFORE + VALUE + AFTER
    encoded = "".join(row.ljust(window_size, "\0") for row in rows).encode(
        "ascii", "replace"
    )
    windows = np.frombuffer(encoded, np.uint8).reshape(-1, window_size).copy()
    windows[:, BEFORE:-AFTER] |= 128
    return windows, np.array(finding_indices, np.int64)


def score(weights: Weights, findings: list[tuple[str, str, str]]) -> np.ndarray:
    """Return the maximum logit over each finding's windows."""
    windows, finding_indices = encode_windows(findings)
    logits = np.full(len(findings), -np.inf)
    for start in range(0, len(windows), _SCORING_BATCH):
        batch = slice(start, start + _SCORING_BATCH)
        np.maximum.at(
            logits, finding_indices[batch], forward(weights, windows[batch])[-1]
        )
    return logits


def forward(weights: Weights, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Run the forward pass and return the activations of every layer, ending with the logits."""
    ngrams = np.lib.stride_tricks.sliding_window_view(windows, _WIDTH, axis=1)
    patches = weights["embedding"].take(ngrams, axis=0).reshape(-1, _WIDTH * _EMBEDDING)
    feature_maps = np.maximum(patches @ weights["filters"] + weights["filter_bias"], 0)
    feature_maps = feature_maps.reshape(len(windows), -1, _FILTERS)
    pooled = np.hstack([feature_maps.max(axis=1), feature_maps.mean(axis=1)])
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
    return (
        patches,
        feature_maps,
        pooled,
        hidden,
        hidden @ weights["output"] + weights["output_bias"],
    )


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean log loss with respect to each weight."""
    patches, feature_maps, pooled, hidden, logits = forward(weights, windows)
    batch_size, num_positions, _ = feature_maps.shape
    d_logits = (sigmoid(logits) - labels) / batch_size
    d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
    d_max, d_mean = np.hsplit(d_hidden @ weights["hidden"].T, 2)
    d_maps = np.repeat(d_mean[:, None] / num_positions, num_positions, axis=1)
    d_maps[
        np.arange(batch_size)[:, None], feature_maps.argmax(axis=1), np.arange(_FILTERS)
    ] += d_max
    d_maps = (d_maps * (feature_maps > 0)).reshape(-1, _FILTERS)
    d_patches = (d_maps @ weights["filters"].T).reshape(
        batch_size, num_positions, _WIDTH, _EMBEDDING
    )
    d_embedded = np.zeros((*windows.shape, _EMBEDDING), d_patches.dtype)
    for offset in range(_WIDTH):
        d_embedded[:, offset : offset + num_positions] += d_patches[:, :, offset]
    d_channels = d_embedded.reshape(-1, _EMBEDDING).T
    return {
        "embedding": np.column_stack(
            [np.bincount(windows.ravel(), d, 256) for d in d_channels]
        ),
        "filters": patches.T @ d_maps,
        "filter_bias": d_maps.sum(axis=0),
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, giving characters of the same class similar embeddings."""
    char_classes = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.punctuation,
    )
    class_mask = np.array(
        [[chr(code) in chars for chars in char_classes] for code in range(128)]
    )
    class_embeddings = np.kron(np.eye(2), class_mask) @ rng.normal(
        size=(2 * len(char_classes), _EMBEDDING)
    )

    def init_layer(*shape: int) -> np.ndarray:
        return rng.normal(size=shape) / np.sqrt(shape[0])

    weights = {
        "embedding": 0.6 * (class_embeddings + rng.normal(size=class_embeddings.shape)),
        "filters": init_layer(_WIDTH * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": init_layer(2 * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": init_layer(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(
    windows: np.ndarray, labels: np.ndarray, steps: int, learning_rate: float, seed: int
) -> Weights:
    """Train on boolean labels using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step, batch in enumerate(
        rng.integers(len(windows), size=(steps, _TRAINING_BATCH)), 1
    ):
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, windows[batch], labels[batch]
        ).items():
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-7)
            )
    return weights


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
