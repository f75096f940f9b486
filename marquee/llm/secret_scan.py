"""Secret detection and redaction using rules and a character-level CNN."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from marquee.llm.frames import AliasedFrame, to_valid_text, with_arrow_udf_columns
from marquee.llm.kernels.candidates import (
    CANDIDATE_KINDS,
    RULE_PATTERNS,
    Candidate,
    find_candidates,
)
from marquee.llm.kernels.char_cnn import Weights, score, sigmoid, encode_windows, train
from marquee.llm.sampling import split_examples

REDACTION_PLACEHOLDER = "[SECRET]"

_CONTEXT_COLUMNS = ["before", "value", "after"]
_SPAN_TYPE = pa.struct(
    {"kind": "str", "start": "i8", "end": "i8", "score": "f8", "match_start": "i8"}
)
_RESULT_SCHEMA = (
    "secrets array<struct<kind: string, start: bigint, end: bigint, score: double, "
    "match_start: bigint>>, n_candidates bigint, redacted string"
)
# Bin width and absolute clipping limit for the logit histogram used in calibration.
_LOGIT_STEP, _LOGIT_LIMIT = 0.1, 30.0


@dataclass(frozen=True)
class SecretTrainingConfig:
    """Training settings for the secret model. The CNN trains on at most `max_examples` findings.

    Each kind's threshold achieves at least `min_recall` on its held-out secrets.
    """

    max_examples: int = 12_000
    min_recall: float = 0.98
    steps: int = 700
    rate: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class SecretModel:
    """CNN weights, Platt scaling coefficients and a probability threshold for each kind."""

    weights: Weights
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the probability that each (before, value, after) is a secret, at equal priors."""
        return sigmoid(self.slope * score(self.weights, findings) + self.intercept)


def fit_secret_model(
    findings: DataFrame, config: SecretTrainingConfig = SecretTrainingConfig()
) -> SecretModel:
    """Train and calibrate a model on labeled findings (kind, before, value, after, is_secret).

    Training uses a bounded, class-balanced sample. Calibration uses every distinct finding in the
    held-out 20%. Rows with a null kind, value or label are dropped; null context counts as empty.
    """
    findings = findings.select("kind", *_CONTEXT_COLUMNS, "is_secret").fillna(
        "", ["before", "after"]
    )
    sample, held_out = split_examples(
        findings.dropna(), ["is_secret"], _CONTEXT_COLUMNS, config.max_examples
    )

    @arrow_udf("binary")
    def sample_window(keys: pa.Array, contexts: pa.Array) -> pa.Array:
        windows, row_indices = encode_windows(_as_tuples(contexts))
        counts = np.bincount(row_indices)
        selected = windows[np.cumsum(counts) - 1 - np.asarray(keys) % counts]
        return pa.array([window.tobytes() for window in selected], pa.binary())

    rows = sample.select(
        "key", "is_secret", sample_window("key", struct(*_CONTEXT_COLUMNS))
    ).collect()
    if len({row.is_secret for row in rows}) < 2:
        raise ValueError("The findings must include both secrets and harmless values")
    _, labels, windows = zip(*sorted(rows))
    features = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1)
    weights = train(features, np.array(labels), config.steps, config.rate, config.seed)
    return _calibrate(weights, held_out, config.min_recall)


def scan_secrets(
    docs: DataFrame, model: SecretModel, text_col: str = "text"
) -> DataFrame:
    """Add `secrets`, `n_candidates` and `redacted`, overwriting any columns with those names.

    The CNN scores every candidate in the full text along with its context. `secrets` is sorted by
    start and kind. It holds all rule matches, plus any other candidate that meets its kind's
    threshold and is not contained in an already selected span. Offsets are in code points, with
    exclusive ends. `start` is the offset of the value, and `match_start` is the offset of the full
    rule match, including the name the value is assigned to. `redacted` is the text with each
    contiguous run of secret values replaced by one placeholder.

    Null or empty text has no secrets and is left unchanged. Rows are processed independently, with
    no deduplication or shuffle.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        candidates = list(find_candidates(texts))
        probs = model.probabilities(
            [(c.before, c.value, c.after) for c in candidates]
        ).round(4)
        secrets = [[] for _ in range(len(texts))]
        redacted = [None] * len(texts)
        for row, scored in groupby(
            zip(candidates, probs), key=lambda pair: pair[0].row
        ):
            secrets[row] = list(_select_secrets(list(scored), model.thresholds))
            if secrets[row]:
                redacted[row] = _redact(texts[row].as_py(), secrets[row])
        results = {
            "secrets": pa.array(secrets, pa.list_(_SPAN_TYPE)),
            "n_candidates": np.bincount(
                np.int64([c.row for c in candidates]), None, len(texts)
            ),
            "redacted": pa.array(redacted, pa.string()),
        }
        return pa.record_batch(results).to_struct_array()

    aliased = AliasedFrame(docs)
    return aliased.restore(
        with_arrow_udf_columns(
            aliased.rows, scan_batch, _RESULT_SCHEMA, to_valid_text(aliased[text_col])
        ),
        secrets=col("secrets"),
        n_candidates=col("n_candidates"),
        redacted=coalesce("redacted", aliased[text_col]),
    )


def _as_tuples(contexts: pa.StructArray) -> list[tuple[str, str, str]]:
    return list(zip(*[column.to_pylist() for column in contexts.flatten()]))


def _select_secrets(
    scored: list[tuple[Candidate, float]], thresholds: dict[str, float]
) -> Iterator[tuple]:
    max_end = 0
    for candidate, prob in sorted(
        scored, key=lambda s: (s[0].start, CANDIDATE_KINDS.index(s[0].kind))
    ):
        if candidate.kind in RULE_PATTERNS or (
            prob >= thresholds[candidate.kind] and candidate.end > max_end
        ):
            max_end = max(max_end, candidate.end)
            yield candidate.kind, candidate.start, candidate.end, prob, candidate.match_start


def _redact(text: str, secrets: list[tuple]) -> str:
    segments, max_end = [], 0
    for _, start, end, *_ in secrets:
        if start > max_end or not segments:
            segments.append(text[max_end:start])
        max_end = max(max_end, end)
    return REDACTION_PLACEHOLDER.join([*segments, text[max_end:]])


def _calibrate(weights: Weights, held_out: DataFrame, min_recall: float) -> SecretModel:
    """Fit Platt scaling and pick each kind's highest threshold <= 0.5 that meets `min_recall`."""

    @arrow_udf("double")
    def binned_logit(contexts: pa.Array) -> pa.Array:
        logits = score(weights, _as_tuples(contexts)).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)
        return pa.array(np.floor(logits / _LOGIT_STEP) * _LOGIT_STEP)

    histogram = (
        held_out.filter(col("kind").isin(CANDIDATE_KINDS))
        .dropDuplicates(["kind", "is_secret", "key"])
        .select(
            binned_logit(struct(*_CONTEXT_COLUMNS)).alias("logit"), "kind", "is_secret"
        )
        .groupBy("logit", "kind", "is_secret")
        .count()
        .toArrow()
    )
    sorted_histogram = histogram.sort_by(
        [(name, "ascending") for name in histogram.column_names]
    )
    logits, kinds, is_secret, counts = map(np.asarray, sorted_histogram.columns)
    slope, intercept = _fit_platt_scaling(logits, is_secret, counts)

    def select_threshold(kind: str) -> float:
        is_positive = (kinds == kind) & is_secret
        needed_for_recall = (
            np.cumsum(counts[is_positive])
            > (1 - min_recall) * counts[is_positive].sum()
        )
        return float(
            sigmoid(slope * logits[is_positive][needed_for_recall] + intercept).min(
                initial=0.5
            )
        )

    return SecretModel(
        weights,
        slope,
        intercept,
        {kind: select_threshold(kind) for kind in CANDIDATE_KINDS},
    )


def _fit_platt_scaling(
    logits: np.ndarray, is_secret: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit a class-balanced logistic regression on the logits using damped Newton steps.

    A weak prior regularizes the fit toward the identity (slope 1, intercept 0) when data is sparse.
    """
    class_totals = np.bincount(is_secret, counts, 2)
    sample_weights = counts * class_totals.min() / class_totals[is_secret.astype(int)]
    features = np.column_stack([logits, np.ones(len(logits))])
    prior_mean = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = (
            features.T @ (sample_weights * (probs - is_secret)) + coefs - prior_mean
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs.tolist()
