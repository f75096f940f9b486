"""Tests for language identification, covering held-out accuracy and calibration."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, substring, when

from marquee.llm import queries
from marquee.llm.corpus import read_table
from marquee.llm.kernels.subwords import BUCKET_BITS, mean_pool_subwords
from marquee.llm.language_id import (
    LanguageTrainingConfig,
    fit_language_model,
    identify_language,
)
from tests.llm.support import create_docs_df, random_text
from tests.support import create_dataframe, to_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
FAST_TRAINING = LanguageTrainingConfig(steps_per_language=20)


@pytest.fixture(scope="module")
def corpus(spark, medium_dir):
    return read_table(spark, medium_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus.filter("doc_id % 2 = 0"))


def test_mean_pooling_is_independent_of_batching():
    embeddings = np.random.default_rng(0).normal(size=(1 << BUCKET_BITS, 3))
    embeddings[0] = 0
    texts = [
        f" {text} "
        for text in (
            "",
            "a",
            "Ab, ab!",
            random_text(0, 20_000),
            "12",
            random_text(1, 9),
        )
    ]
    batched, counts = mean_pool_subwords(pa.array(texts), embeddings)
    assert batched == pytest.approx(
        np.vstack([mean_pool_subwords(pa.array([t]), embeddings)[0] for t in texts])
    )
    assert counts.tolist() == [3 * len(re.findall("[A-Za-z]", text)) for text in texts]


def test_held_out_documents_are_identified_and_accepted(corpus, model):
    rows = identify_language(
        corpus.filter("doc_id % 2 = 1 AND n_chars > 100"), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.99
    assert np.mean([row.rejected for row in rows]) <= 0.01


def test_rejects_unreliable_predictions_on_short_texts(corpus, model):
    short_docs = corpus.filter("doc_id % 2 = 1").withColumn(
        "text", substring("text", 20, 12)
    )
    rows = identify_language(short_docs, model).collect()
    rejected_accuracy, accepted_accuracy = (
        np.mean(
            [row.lang_pred == row.lang for row in rows if row.rejected is is_rejected]
        )
        for is_rejected in (True, False)
    )
    assert rejected_accuracy < accepted_accuracy >= 0.9


def test_rejects_unseen_script(spark, model):
    row = identify_language(
        create_docs_df(spark, ["Это текст на другом языке " * 20]), model
    ).first()
    assert row.rejected and row.lang_pred in model.languages


def test_prediction_uses_full_text_not_prefix(spark, corpus, model):
    long_docs = corpus.filter("n_chars > 999")
    de, fr = (
        long_docs.filter(long_docs.lang == lang).first().text for lang in ("de", "fr")
    )
    assert (
        identify_language(create_docs_df(spark, [de * 30 + fr * 900]), model)
        .first()
        .lang_pred
        == "fr"
    )


@pytest.mark.parametrize(
    ("rows", "language"),
    [
        ([], "und"),
        ([(None, "en"), ("42", "en"), ("word", None)], "und"),
        ([("a", "xx")] * 2, "xx"),
    ],
)
def test_rejects_nothing_with_insufficient_training_data(spark, rows, language):
    model = fit_language_model(
        create_dataframe(spark, LABELLED_SCHEMA, rows), FAST_TRAINING
    )
    row = identify_language(create_docs_df(spark, ["some words"]), model).first()
    assert (row.lang_pred, row.rejected) == (language, False)


def test_query_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, documents, tmp_path
):
    rows = to_sorted_rows(queries.document_languages(spark, sample_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    is_held_out = col("doc_id").isin(
        [doc_id for doc_id, held_out, *_ in rows if held_out]
    )
    relabelled = documents.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_rows(queries.document_languages(spark, str(tmp_path))) == rows
