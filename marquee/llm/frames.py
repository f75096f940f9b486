"""DataFrame helpers shared by the corpus operators for handling input and output columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    inline,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from marquee.sources.storage import Scratch, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(column: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def id_or_content_hash(id_col: str, *content_cols: str) -> Column:
    """Return the row's id, falling back to a content hash (at least 2**62) if it is null."""
    content_hash = shiftrightunsigned(xxhash64(*content_cols), 2) + (1 << 62)
    return coalesce(col(id_col).cast("bigint"), content_hash)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite component."""
    return forall(vector, lambda x: F.abs(x) < float("inf")).eqNullSafe(True)


class AliasedFrame:
    """An input DataFrame with its columns aliased to avoid collisions with intermediate columns."""

    def __init__(self, rows: DataFrame):
        self._names = {f"given_{i}": name for i, name in enumerate(rows.columns)}
        self.rows = rows.toDF(*self._names)

    def __getitem__(self, name: str) -> str:
        """Return the alias of an input column (case-insensitive)."""
        return {original.lower(): alias for alias, original in self._names.items()}[
            name.lower()
        ]

    def restore(self, rows: DataFrame, **results: Column) -> DataFrame:
        """Restore the input column names and append `results`, replacing same-named columns."""
        input_cols = [
            col(alias).alias(original)
            for alias, original in self._names.items()
            if original.lower() not in results
        ]
        return rows.select(
            *input_cols, *[value.alias(name) for name, value in results.items()]
        )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, evaluating it once per row and replacing same-named columns."""
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in rows.select(fields).columns}
    passthrough_cols = [
        name for name in rows.columns if name.lower() not in field_names
    ]
    return rows.select(
        *["`" + name.replace("`", "``") + "`" for name in passthrough_cols], fields
    )


def with_arrow_udf_columns(
    rows: DataFrame, func: Callable, schema: str, *input_cols: Column
) -> DataFrame:
    """Apply an Arrow UDF that returns a struct array, and add its fields as columns.

    Only `input_cols` are serialised to Python, so the other columns may be of any type.
    """
    return with_struct_fields(
        rows, arrow_udf(func, StructType.fromDDL(schema))(*input_cols)
    )


def store(rows: DataFrame, into: Scratch | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up the shuffle files it produced."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return into.store(rows) if into else materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
