"""Helpers for building small DataFrames and comparing results."""

import io
import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                connection.execute(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql).arrow())


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as UTC instants."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_key_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right and (type(left) is type(right) or isinstance(left, datetime))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-10,
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that Spark knows its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def group_movies_by_user(ranked_df: DataFrame) -> dict[int, list[int]]:
    """Return {user_id: [movie_id, ...]} with each user's movies in rank order."""
    movies_by_user = defaultdict(list)
    for user_id, rank, movie_id in to_sorted_rows(
        ranked_df.select("user_id", "rank", "movie_id")
    ):
        movies_by_user[user_id].append(movie_id)
        assert rank == len(movies_by_user[user_id])
    return dict(movies_by_user)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
