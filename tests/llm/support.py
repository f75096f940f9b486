"""Small synthetic corpora and helpers for the tests."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r",
    "x",
    "Two words",
    "two  WORDS\n",
    "It's 12,345.6 o'clock, isn't it?  \n\n  We'll see...  ",
    "ÉCOLE école Straße ΟΔΟΣ İstanbul café ́alone",
    "日本語のテキスト　 全角 👩‍👩‍👧 emoji",
    "no  break  wide \nline\x85 next\x1f unit\x00 nul﻿",
    "before<|endoftext|>after <|endoftext|> <|startoftext|> <|endoftext|",
]


def random_text(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 8)))
        for _ in range(n_words)
    )


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_dataframe(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs quoting."""
    return df.select("*", *[lit("mine").alias(name) for name in (*names, "odd.`name")])


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Compute connected components by minimum-label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
