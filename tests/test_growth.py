"""Scalability tests for shuffle volume and task size in large jobs, using synthetic ratings."""

import re

import numpy as np
import pytest

from marquee.model import FactorModel
from marquee.operators import joins, refit, tastes
from marquee.queries import evaluating
from marquee.sources.storage import Scratch, freeing_shuffles
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows


def _create_ratings(spark, n_users: int):
    """Create ratings where every user rates movies 0 to 4 and user 0 also rates movie 9 twice."""
    common_df = spark.range(5 * n_users).selectExpr(
        "id div 5", "id % 5", "double(1 + id * id % 7)"
    )
    rare_df = spark.sql("VALUES (0L, 9L, 2D), (0L, 9L, 5D)")
    return common_df.union(rare_df).toDF("user_id", "movie_id", "rating")


@pytest.fixture
def stored(monkeypatch) -> list[set[str]]:
    """Record the column names of each intermediate table written by `Scratch.store`."""
    column_sets, original_store = [], Scratch.store

    def store_spy(scratch, df):
        column_sets.append(set(df.columns))
        return original_store(scratch, df)

    monkeypatch.setattr(Scratch, "store", store_spy)
    return column_sets


def test_overlapping_fits_restore_shuffle_cleanup_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    first_context = freeing_shuffles(spark)
    second_context = freeing_shuffles(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == original_value


def _get_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle that was explicitly sized by row count."""
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plan)
    ]


def test_sweep_alpha_computes_metrics_in_bounded_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    partition_counts = _get_shuffle_partition_counts(
        get_physical_plan(evaluating.sweep_alpha(spark, awkward_dir))
    )
    assert len(partition_counts) == 4 and min(partition_counts) > 7 * 10


def test_warm_start_materializes_user_factors_once_and_initializes_new_movies(
    spark, stored
):
    users_df = create_dataframe(
        spark, "user_id bigint, features array<float>", [(1, [1.0]), (2, [2.0])]
    )
    movies_df = create_dataframe(
        spark, "movie_id bigint, features array<float>", [(5, [1.0]), (6, [3.0])]
    )
    ratings_df = create_dataframe(
        spark, "user_id long, movie_id long, rating double", [(1, 5, 4.0), (2, 7, 3.0)]
    )
    refitted = refit.warm_start(
        FactorModel(users_df, movies_df), ratings_df, iterations=2
    )
    assert sum({"user_id", "features"} <= columns for columns in stored) == 1

    expected = 2.0
    for _ in range(3):
        expected = 3 * expected / (expected**2 + 0.1)
    assert to_sorted_rows(refitted.movies)[1:] == [
        (6, 0, [3.0]),
        (7, 1, [pytest.approx(expected)]),
    ]


def _model(spark, n_users: int) -> FactorModel:
    """Build a model of movies 0 to 9 in which higher movie IDs score higher for every user."""
    users_df = spark.range(n_users).selectExpr(
        "id AS user_id", "array(float(id + 1)) AS features"
    )
    movies_df = spark.range(10).selectExpr(
        "id AS movie_id", "array(float(id)) AS features"
    )
    return FactorModel(users_df, movies_df)


def _count_shuffles_with_column(column: str, df) -> int:
    """Count the shuffles in the physical plan whose input includes the column."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*", get_physical_plan(df), re.MULTILINE
    )
    return sum(f"{column}#" in columns for columns in exchange_inputs)


def _catalog(spark):
    genres = [
        (0, "b|a"),
        (1, "é|Z|a"),
        (1, "c"),
        (2, None),
        (3, ""),
        (7, "a"),
        (8, "x"),
        (9, "y"),
    ]
    return tastes.build_genre_catalog(
        create_dataframe(spark, "movie_id bigint, genres string", genres)
    )


@pytest.mark.parametrize("listed", ["true", "movie_id IN (2, 3)", "false"])
def test_user_profiles_avoid_collecting_genre_tokens_for_large_inputs(
    spark, monkeypatch, listed
):
    edge_cases_df = spark.sql(
        "VALUES (50L, 2L, 1D), (51L, 77L, 1D), (52L, NULL, 1D), (NULL, 0L, 1D)"
    )
    inputs = (
        _create_ratings(spark, 20).union(edge_cases_df),
        _catalog(spark).filter(listed),
        _model(spark, 1).movies,
    )
    expected_tables = [
        tastes.build_user_profiles(*inputs[:n_args]).toArrow() for n_args in (2, 3)
    ]
    monkeypatch.setattr(tastes, "is_small", lambda df: "user_id" not in df.columns)
    for n_args, expected_table in zip((2, 3), expected_tables):
        profiles_df = tastes.build_user_profiles(*inputs[:n_args])
        assert "collect_set(tokens" not in get_physical_plan(profiles_df)
        actual, expected = (
            [(*r[:3], sorted(r[3])) for r in to_sorted_rows(t)]
            for t in (profiles_df, expected_table)
        )
        assert (profiles_df.columns, actual) == (expected_table.column_names, expected)
