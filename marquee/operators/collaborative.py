"""Predictions and recommendations from a factor model."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, transform

from marquee.functions.numbers import dot_product, norm
from marquee.model import FactorModel
from marquee.operators.joins import is_small, lookup
from marquee.operators.lists import ENTRY_COLUMNS
from marquee.operators.search import (
    top_k_by_dot_product,
    join_copartitioned,
    repartition_by_user,
)
from marquee.operators.tastes import collect_seen_movies
from marquee.settings import LIST_LENGTH, ListSettings


@contextmanager
def held_by_user(model: FactorModel) -> Iterator[FactorModel]:
    """Yield the model for repeated use, with user vectors repartitioned once and cached if large."""
    pruned_model = model.bare()
    if is_small(pruned_model.users):
        yield pruned_model
        return
    users = repartition_by_user(pruned_model.users).persist()
    try:
        # Spark only knows the partitioning of a cached DataFrame once it is materialized.
        users.count()
        yield replace(pruned_model, users=users)
    finally:
        users.unpersist()


def with_vectors(model: FactorModel, pairs: DataFrame, how: str = "inner") -> DataFrame:
    """Join `user_vector` and `movie_vector` to rows with a user_id and a movie_id."""
    users = model.users.select("user_id", col("features").alias("user_vector"))
    movies = model.movies.select("movie_id", col("features").alias("movie_vector"))
    return lookup(
        lookup(pairs, users, "user_id", how), movies, "movie_id", how, probe=pairs
    )


def predict(
    model: FactorModel, pairs: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add the unclipped `prediction` to rows with a user_id and a movie_id.

    Rows whose user or movie has no vector are dropped, or get null if `keep_unknown` is set.
    """
    joined = with_vectors(model, pairs, "left" if keep_unknown else "inner")
    prediction = dot_product("user_vector", "movie_vector", model.rank)
    return joined.select(*pairs.columns, prediction.alias("prediction"))


def candidates(
    model: FactorModel, length: int, users: DataFrame | None = None
) -> DataFrame:
    """Return the top-scoring movies, including rated ones, for all model users or only `users`."""
    user_vectors = model.bare().users
    if users is None:
        return top_k_by_dot_product(user_vectors, model.movies, length)
    selected_users = users.select("user_id").distinct()
    if is_small(selected_users) or is_small(user_vectors):
        selected_vectors = user_vectors.join(selected_users, "user_id", "left_semi")
        return top_k_by_dot_product(selected_vectors, model.movies, length)
    # Avoid a semi join, which Spark would push below the shuffle that repartitions the users.
    return top_k_by_dot_product(
        join_copartitioned(user_vectors, selected_users),
        model.movies,
        length,
        is_spread=True,
    )


def generate_unseen_candidates(
    model: FactorModel, history: DataFrame, length: int, pool: int | None
) -> DataFrame:
    """Return the top-scoring movies for each user in the model, excluding those in their history.

    If `pool` is set, only the top `pool` movies are considered, the result includes `pool_rank`,
    and a list may be shorter than `length`. Otherwise lists are always filled.
    """
    users = model.bare().users.join(
        collect_seen_movies(history, model.movies), "user_id", "left"
    )
    return top_k_by_dot_product(users, model.movies, length, pool)


def recommend_als(
    model: FactorModel, history: DataFrame, settings: ListSettings = ListSettings()
) -> DataFrame:
    """Recommend the top unrated movies from each user's candidate pool, using only ALS scores."""
    return generate_unseen_candidates(
        model, history, settings.length, settings.pool
    ).select(ENTRY_COLUMNS)


def find_similar_movies(
    model: FactorModel, movies: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Find each catalog movie's nearest catalog neighbours by cosine similarity, excluding itself."""
    unit_vectors = (
        model.movies.join(movies, "movie_id", "left_semi")
        .withColumn("norm", norm("features", model.rank))
        .filter(col("norm") > 0)
        .select(
            "movie_id",
            transform("features", lambda x: x / col("norm")).alias("features"),
        )
    )
    queries = unit_vectors.select(
        col("movie_id").alias("origin_id"), "features", array("movie_id").alias("seen")
    )
    return top_k_by_dot_product(queries, unit_vectors, length).select(
        col("origin_id").alias("movie_id"),
        "rank",
        col("movie_id").alias("similar_movie_id"),
        col("score").alias("similarity"),
    )
