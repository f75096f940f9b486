"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). All stages except the last preserve the input columns.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    crc32,
    length,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.corpus import (
    limit_arrow_batch_size,
    read_table,
    resolve_tokenizer_path,
)
from marquee.llm.frames import AliasedFrame, store
from marquee.llm.language_id import fit_language_model, identify_language
from marquee.llm.packing import pack_documents
from marquee.llm.queries import PACKING_TOKENIZER
from marquee.llm.secret_labels import bootstrap_findings
from marquee.llm.secret_scan import fit_secret_model, scan_secrets
from marquee.llm.simhash import drop_near_duplicates
from marquee.llm.suffix_dedup import remove_duplicate_substrings
from marquee.sources.storage import Scratch, escape_glob, glob_paths, touch

_COMPLETE = "_COMPLETE"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labels and drop documents it rejects (e.g. no letters)."""
    limit_arrow_batch_size(spark)
    identified = identify_language(
        _alias_passthrough_columns(docs), fit_language_model(docs)
    )
    return _restore_columns(identified.filter(~col("rejected")), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per near-duplicate cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes and drop documents left empty.

    Documents whose text was already null or empty pass through unchanged.
    """
    limit_arrow_batch_size(spark)
    deduped = remove_duplicate_substrings(_alias_passthrough_columns(docs), length=100)
    is_emptied = (size("removed_spans") > 0) & (col("kept_text") == "")
    return _restore_columns(deduped.filter(~is_emptied), docs, "kept_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder. No documents are dropped."""
    limit_arrow_batch_size(spark)
    model = fit_secret_model(bootstrap_findings(docs))
    return _restore_columns(
        scan_secrets(_alias_passthrough_columns(docs), model), docs, "redacted"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their segments, packed into sequences of up to 2048 tokens."""
    limit_arrow_batch_size(spark)
    segments = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), capacity=2048
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet for the next.

    A stage's temporary tables and intermediate input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        output = Scratch(spark)
        with Scratch(spark):
            docs = store(stage(spark, docs, sf_dir), into=output)
        if previous_output:
            previous_output.discard()
        previous_output = output
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in `folder` and resume after the last completed one.

    Outputs are written to STAGE/INPUT-ID, where INPUT is the ID of the stage's input, and are only
    reused if they have a completion marker. Partial writes are therefore never read, and any change
    to the source files reruns every stage. Nothing in `folder` is ever deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_id = _fingerprint_input_files(docs)
    for name, stage in STAGES:
        if markers := glob_paths(spark, folder, f"{name}/{input_id}-*/{_COMPLETE}"):
            output_path = markers[0].removesuffix(f"/{_COMPLETE}")
        else:
            output_path = f"{folder}/{name}/{input_id}-{uuid.uuid4().hex}"
            with Scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(output_path)
            touch(spark, f"{output_path}/{_COMPLETE}")
        docs = spark.read.parquet(escape_glob(output_path))
        input_id = output_path.rpartition("-")[2]
    return docs


def _fingerprint_input_files(table: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's source files."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    file_hashes = table.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(F.hex(zeroifnull(bit_xor("file")))).first()[0]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except `doc_id` and `text` to avoid collisions with operator output."""
    aliased = AliasedFrame(docs)
    return aliased.rows.withColumnsRenamed(
        {aliased[name]: name for name in ("doc_id", "text")}
    )


def _restore_columns(
    rows: DataFrame, docs: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Restore the original columns of `docs`, recomputing `n_chars` where the text changed."""
    columns = dict(
        zip(docs.columns, map(col, _alias_passthrough_columns(docs).columns))
    )
    columns["text"] = col(text_col)
    if "n_chars" in columns and text_col != "text":
        new_length = when(col(text_col) != col("text"), length(text_col))
        columns["n_chars"] = coalesce(new_length, columns["n_chars"])
    return rows.select(*[column.alias(name) for name, column in columns.items()])
