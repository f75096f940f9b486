"""Predefined corpus queries. Each takes (spark, data_dir) and applies one operator to a table.

Where an operator's output is as large as the corpus, the query returns digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from marquee.llm import bpe
from marquee.llm.corpus import read_table, resolve_tokenizer_path
from marquee.llm.embedding_dedup import cluster_embeddings
from marquee.llm.kernels.candidates import CANDIDATE_KINDS, RULE_PATTERNS
from marquee.llm.language_id import fit_language_model, identify_language
from marquee.llm.packing import pack_documents
from marquee.llm.pii import pseudonymize
from marquee.llm.secret_labels import bootstrap_findings
from marquee.llm.secret_scan import fit_secret_model, scan_secrets
from marquee.llm.simhash import cluster_by_simhash
from marquee.llm.suffix_dedup import remove_duplicate_substrings
from marquee.llm.top_k import nearest_by_inner_product
from marquee.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PII_KEY_SETTING = "spark.marquee.pii.secret"

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate an advertising, gambling, adult or spam site.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    chunks = pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's embeddings into connected components at cosine similarity >= 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its connected component at Hamming distance <= 2."""
    clusters = cluster_by_simhash(read_table(spark, data_dir, "documents"))
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return clusters.select("doc_id", hex_fingerprint, "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule matches, plus all its secret spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_secrets(docs, fit_secret_model(bootstrap_findings(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def to_sortable_match(span: Column) -> Column:
        kind, start = span["kind"], span["match_start"]
        text = concat_ws(":", kind, start, span["end"])
        order = array_position(lit(CANDIDATE_KINDS), kind)
        return struct(start.alias("start"), order.alias("order"), text.alias("text"))

    def serialize_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sortable_match))["text"], ",")

    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_PATTERNS
        ],
        sha2(serialize_spans(filter_by_kind(*RULE_PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        "n_candidates",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes; return removal counts and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to its host's trust and distrust scores."""
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_WORDS
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_TOKENIZER))
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, plus the count and kinds of replacements.

    Set `spark.marquee.pii.secret` to your key. The default is public and only suitable for testing.
    """
    key = spark.conf.get(PII_KEY_SETTING, "a public key for trials")
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    n_replaced = size("pii_kinds").cast("bigint").alias("n_replaced")
    kinds = array_join("pii_kinds", ",").alias("pii_kinds")
    return pseudonymized.select("doc_id", "text", n_replaced, kinds)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all rows for the exact top 10 neighbors by inner product of every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings
    )
