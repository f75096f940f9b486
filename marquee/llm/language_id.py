"""Language identification from averaged, hashed subword embeddings, with calibrated rejection."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, col, concat, lit

from marquee.kernels.arrays import to_list_array, to_matrix
from marquee.llm.frames import to_valid_text, with_arrow_udf_columns
from marquee.llm.kernels.subwords import (
    BUCKET_BITS,
    mean_pool_subwords,
    sample_subwords,
    log_softmax,
    train,
)
from marquee.llm.sampling import split_examples

UNDETERMINED = "und"

# Candidate (temperature, half_length) pairs for the calibration grid search.
_CALIBRATION_GRID = list(
    product([2 ** (step / 2) for step in range(-4, 7)], [0, 30, 100, 300])
)
_NUM_SCORE_BINS = 100
# Label smoothing: calibration assumes this fraction of labels is wrong, to avoid overconfidence.
_LABEL_NOISE = 1e-3


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for `fit_language_model`.

    Training uses at most `max_examples` documents, each represented by `subwords` subwords sampled
    from its full text. `error_cost` is the cost of accepting a wrong prediction relative to
    rejecting a correct one.
    """

    max_examples: int = 8000
    subwords: int = 512
    dimension: int = 16
    steps_per_language: int = 500
    rate: float = 1.0
    error_cost: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    Logits are divided by `temperature` and scaled down for short texts; they are halved for a text
    with `half_length` subwords. Predictions that score below `threshold` are rejected.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    half_length: float = 0.0
    threshold: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the raw logits and subword counts of space-padded texts."""
        hidden, counts = mean_pool_subwords(texts, self.embeddings)
        return hidden @ self.weights, counts


def fit_language_model(
    labelled_df: DataFrame,
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train on a bounded, language-balanced sample, then calibrate on a holdout set.

    Calibration uses every distinct text in the 20% holdout. Rows with a null label or no letters
    are dropped; if none remain, the model predicts only 'und' (undetermined).
    """
    examples_df = labelled_df.select(_pad_text(text_col), col(label_col).cast("string"))
    examples_df = examples_df.toDF("text", "label").dropna().filter(_has_letter("text"))
    train_df, holdout_df = split_examples(
        examples_df, ["label"], ["text"], config.max_examples
    )

    @arrow_udf("array<int>")
    def sample_subwords_udf(texts: pa.Array, keys: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.binary()), keys)
        samples = [
            sample_subwords(text.as_py(), config.subwords, key.as_py())
            for text, key in rows
        ]
        return pa.array(samples, pa.list_(pa.int32()))

    train_table = train_df.select(
        "label", "key", sample_subwords_udf("text", "key").alias("subwords")
    ).toArrow()
    if not len(train_table):
        return LanguageModel(
            [UNDETERMINED], np.zeros((1 << BUCKET_BITS, 1), np.float32), np.eye(1)
        )
    train_table = train_table.sort_by([("label", "ascending"), ("key", "ascending")])
    languages, labels = np.unique(train_table["label"].to_pylist(), return_inverse=True)
    embeddings, weights = train(
        to_matrix(train_table["subwords"]).astype(np.int32),
        labels,
        config.dimension,
        config.steps_per_language * len(languages),
        config.rate,
        config.seed,
    )
    if len(languages) < config.dimension:
        # Mean pooling is linear, so fold the output layer into the embeddings to reduce their width.
        embeddings = embeddings @ weights
        weights = np.eye(len(languages))
    model = LanguageModel(languages.tolist(), embeddings, weights)
    return _calibrate(model, holdout_df, config.error_cost)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Classify each full text, adding or replacing the lang_pred, score and rejected columns.

    `lang_pred` is the most probable language, with ties broken alphabetically, and `score` is its
    calibrated probability. Null texts and texts with no letters are labelled 'und' with score 0 and
    rejected. Predictions depend only on the text, so duplicate rows get the same result and no
    shuffle is needed.
    """

    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        log_probs = _calibrated_log_probs(
            *model.logits(texts), model.temperature, model.half_length
        )
        has_letter = np.asarray(has_letter)
        languages = np.array(model.languages, object)
        scores = np.exp(log_probs.max(axis=1)).round(6) * has_letter
        results = {
            "lang_pred": np.where(
                has_letter, languages[log_probs.argmax(axis=1)], UNDETERMINED
            ),
            "score": scores,
            "rejected": ~has_letter | (scores < model.threshold),
        }
        return pa.record_batch(results).to_struct_array()

    schema = "lang_pred string, score double, rejected boolean"
    return with_arrow_udf_columns(
        docs, predict, schema, _pad_text(text_col), _has_letter(text_col)
    )


def _pad_text(text_col: str) -> Column:
    return concat(lit(" "), to_valid_text(text_col), lit(" "))


def _has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}").eqNullSafe(True)


def _calibrated_log_probs(
    logits: np.ndarray, counts: np.ndarray, temperature: float, half_length: float
) -> np.ndarray:
    """Return log-probabilities after temperature and text-length scaling."""
    return log_softmax(
        logits * (counts / np.maximum(counts + half_length, 1) / temperature)[:, None]
    )


def _calibrate(
    model: LanguageModel, holdout_df: DataFrame, error_cost: float
) -> LanguageModel:
    """Select the scaling that minimizes log loss, then the threshold that minimizes cost.

    The threshold is at least the midpoint between chance level and 1, because the labelled data
    cannot show how the model scores text in unseen languages.
    """
    num_classes = len(model.languages)

    def compute_logits(texts: pa.Array) -> pa.Array:
        logits, counts = model.logits(texts)
        return pa.StructArray.from_arrays(
            [to_list_array(logits), counts], ["logits", "subwords"]
        )

    def compute_bin_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            logits = to_matrix(batch["logits"])
            labels = np.asarray(batch["truth"])
            targets = (1 - _LABEL_NOISE) * np.eye(num_classes)[
                labels
            ] + _LABEL_NOISE / num_classes
            is_correct = logits.argmax(axis=1) == labels
            for grid_index, scaling in enumerate(_CALIBRATION_GRID):
                log_probs = _calibrated_log_probs(
                    logits, np.asarray(batch["subwords"]), *scaling
                )
                bins = (np.exp(log_probs.max(axis=1)) * _NUM_SCORE_BINS).astype(int)
                metrics = {
                    "loss": -(targets * log_probs).sum(axis=1),
                    "cost": np.where(is_correct, 1.0, -error_cost),
                }
                sums = {
                    name: np.bincount(bins, values) for name, values in metrics.items()
                }
                bin_ids = np.arange(bins.max() + 1)
                yield pa.record_batch(
                    {"scaling": 0 * bin_ids + grid_index, "bin": bin_ids} | sums
                )

    label_index = array_position(lit(model.languages), col("label")) - 1
    bin_stats = (
        with_arrow_udf_columns(
            holdout_df,
            compute_logits,
            "logits array<double>, subwords bigint",
            col("text"),
        )
        .select("key", label_index.alias("truth"), "logits", "subwords")
        .filter(col("truth") >= 0)
        .dropDuplicates(["key", "truth"])
        .mapInArrow(
            compute_bin_stats, "scaling bigint, bin bigint, loss double, cost double"
        )
        .groupBy("scaling", "bin")
        .sum("loss", "cost")
        .collect()
    )
    min_threshold = (1 + 1 / num_classes) / 2
    if not bin_stats:
        return replace(model, threshold=min_threshold)
    losses, rejection_costs = np.zeros((2, len(_CALIBRATION_GRID), _NUM_SCORE_BINS + 1))
    for grid_index, bin_id, loss, cost in bin_stats:
        losses[grid_index, bin_id], rejection_costs[grid_index, bin_id] = loss, cost
    best_index = losses.sum(axis=1).argmin()
    num_rejected_bins = np.argmin(
        np.append(0, np.cumsum(rejection_costs[best_index, :-1]))
    )
    temperature, half_length = _CALIBRATION_GRID[best_index]
    threshold = max(float(num_rejected_bins) / _NUM_SCORE_BINS, min_threshold)
    return replace(
        model, temperature=temperature, half_length=half_length, threshold=threshold
    )
