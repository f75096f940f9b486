"""Helpers for reading a text corpus's Parquet tables and configuring the session for them."""

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import escape_glob

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already sets a limit.

    A task needs several times its batch size in working memory, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read `<directory>/<name>.parquet`, which may be a single file or a directory of files."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(escape_glob(f"{directory}/{name}.parquet"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. `directory` defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
