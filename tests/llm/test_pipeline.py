"""Test each stage of the corpus pipeline on a corpus with injected edge cases."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm.corpus import resolve_tokenizer_path
from marquee.llm.frames import store
from marquee.llm.queries import PACKING_TOKENIZER
from tests.llm.support import create_docs_df, with_conflicting_columns
from tests.support import create_dataframe, to_sorted_rows

NULL, EMPTY, DIGITS, COPY, QUOTING, EXCERPT, LEAKING, REPEATED = range(1000, 1008)
# Fake password, used only for testing.
LEAKED_SECRET = "password=correct.horse.42"


@pytest.fixture(scope="module")
def stages(spark, documents, sample_dir) -> dict[str, list]:
    """Return the input rows and each stage's output rows, keyed by stage name."""
    source_df = documents.filter(
        "lang = 'en' AND n_chars > 2000 AND text NOT RLIKE '[^A-Za-z .,\n]'"
    )
    original = source_df.orderBy("doc_id").first().text
    words = original.split()
    injected_texts = {
        NULL: None,
        EMPTY: "",
        DIGITS: "1 2 3",
        COPY: original.upper(),
        QUOTING: " ".join(words[::-1]) + original[300:800],
        EXCERPT: original[900:1400],
        LEAKING: f"{' '.join(words[::2])} {LEAKED_SECRET}",
        REPEATED: " ".join(words[::3]),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in injected_texts.items()
    ]
    docs_df = documents.union(
        create_dataframe(spark, documents.schema.toDDL(), [*rows, rows[-1]])
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "rejected", "row", "others", "kept_text", "redacted"
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, sample_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def _texts_by_doc_id(rows: list) -> dict[int, str]:
    return {row.doc_id: row.text for row in rows}


def test_all_stages_except_last_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name][0].__fields__ == stages["input"][0].__fields__
        assert all(row.n_chars == len(row.text) for row in stages[name])
        assert all(set(row[5:]) == {"mine"} for row in stages[name])


def test_language_id_drops_rejected_documents_and_keeps_prose(stages):
    before = _texts_by_doc_id(stages["input"])
    after = _texts_by_doc_id(stages["language_id"])
    assert not after.keys() & {NULL, EMPTY, DIGITS}
    assert after.items() >= {
        item for item in before.items() if len(item[1] or "") > 200
    }


def test_near_dedup_keeps_one_document_per_cluster(stages):
    retained_ids = [row.doc_id for row in stages["simhash_near_dedup"]]
    assert (
        sorted(retained_ids)[-4:] == [QUOTING, EXCERPT, LEAKING, REPEATED]
        and COPY not in retained_ids
    )
    assert len({row.text for row in stages["simhash_near_dedup"]}) == len(retained_ids)


def test_suffix_dedup_removes_duplicate_substrings_and_drops_empty_documents(stages):
    before = _texts_by_doc_id(stages["simhash_near_dedup"])
    after = _texts_by_doc_id(stages["suffix_array_dedup"])
    assert after[QUOTING] == before[QUOTING][:-500]
    assert after[REPEATED] == before[REPEATED] and EXCERPT not in after


def test_secret_scan_redacts_secrets_without_dropping_documents(stages):
    before = _texts_by_doc_id(stages["suffix_array_dedup"])
    after = _texts_by_doc_id(stages["secret_scan"])
    assert after[LEAKING] == before[LEAKING].replace(LEAKED_SECRET, "password=[SECRET]")
    assert after.keys() == before.keys() and after[REPEATED] == before[REPEATED]


def test_packed_sequences_match_tokenized_cleaned_texts(stages):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    packed_bytes = dict.fromkeys(_texts_by_doc_id(stages["secret_scan"]), b"")
    for piece in sorted(stages["packing"]):
        packed_bytes[piece.doc_id] += piece.ids
    for doc_id, text in _texts_by_doc_id(stages["secret_scan"]).items():
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packed_bytes[doc_id], "<u4").tolist() == [*token_ids, 1]


def test_empty_corpus_returns_no_sequences(spark, documents, tmp_path):
    documents.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resumable_run_matches_regular_run(spark, sample_dir, tmp_path):
    columns = ["doc_id", "start", "ids_crc32"]
    resumable_df = corpus_pipeline.run_resumably(
        spark, sample_dir, f"{tmp_path}/my [own] stages"
    )
    expected = to_sorted_rows(corpus_pipeline.run(spark, sample_dir).select(columns))
    assert expected and to_sorted_rows(resumable_df.select(columns)) == expected


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(letter: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(letter)
            suffix = (
                raise_error(lit("stopped")).cast("string")
                if letter in failing_stages
                else letter
            )
            return docs_df.withColumn("text", concat("text", lit(suffix)))

        return letter, stage

    def run_pipeline() -> list:
        started_stages.clear()
        return to_sorted_rows(
            corpus_pipeline.run_resumably(spark, str(tmp_path), f"{tmp_path}/stages")
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_append_stage, "abc")))
    create_docs_df(spark, ["x"]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline()
    failing_stages.clear()
    assert (run_pipeline(), started_stages) == ([(0, "xabc")], ["b", "c"])
    assert (run_pipeline(), started_stages) == ([(0, "xabc")], [])
    create_docs_df(spark, ["y"]).write.parquet(
        f"{tmp_path}/documents.parquet", mode="append"
    )
    assert (run_pipeline(), started_stages) == (
        [(0, "xabc"), (0, "yabc")],
        ["a", "b", "c"],
    )
