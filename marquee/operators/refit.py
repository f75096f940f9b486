"""Incremental updates to a saved model without retraining from scratch.

Factor vectors are solved with the rank and regularization that the model was trained with.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from marquee.model import FactorModel
from marquee.operators.alternation import SideSolver, alternate, last_of, rated_pairs
from marquee.operators.joins import lookup, upsert_by_key
from marquee.sources.storage import materialize


def union_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """Union historical ratings and feed events as (user_id, movie_id, rating)."""
    columns = ["user_id", "movie_id", "rating"]
    return history.select(columns).unionByName(events.select(columns))


def fold_in_users(
    model: FactorModel, history: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute new factors for users with a feed event for a movie in the model.

    Each vector is solved from all of the user's ratings, with the movie factors held fixed.
    """
    known_movie_events = lookup(
        events, model.movies.select("movie_id"), "movie_id", "left_semi"
    )
    active_users = known_movie_events.select("user_id").distinct()
    pairs = rated_pairs(
        lookup(union_ratings(history, events), active_users, "user_id", "left_semi")
    )
    known_users = model.users.select("user_id", lit(True).alias("is_known"))
    return (
        SideSolver(pairs, "user", model.update_settings())
        .solve(model.movies)
        .join(known_users, "user_id", "left")
        .select(
            "user_id",
            isnull("is_known").alias("is_new"),
            "n_ratings",
            "loss",
            "features",
        )
    )


def fold_in_movies(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute factors for rated movies missing from the model, with the user factors held fixed."""
    new_movie_pairs = rated_pairs(
        lookup(ratings, model.movies.select("movie_id"), "movie_id", "left_anti")
    )
    return SideSolver(new_movie_pairs, "movie", model.update_settings()).solve(
        model.users
    )


def catch_up(model: FactorModel, history: DataFrame, events: DataFrame) -> FactorModel:
    """Upsert factors for users with events or no existing vector, then fold in new movies."""
    model = model.bare()
    ratings = union_ratings(history, events)
    active_users = events.select("user_id").distinct()
    unchanged_users = model.users.select("user_id").join(
        active_users, "user_id", "left_anti"
    )
    pairs = rated_pairs(lookup(ratings, unchanged_users, "user_id", "left_anti"))
    user_factors = materialize(
        SideSolver(pairs, "user", model.update_settings()).solve(model.movies)
    )
    model = replace(
        model, users=materialize(upsert_by_key(model.users, user_factors, "user_id"))
    )
    movie_factors = fold_in_movies(model, ratings).select(model.movies.columns)
    return replace(model, movies=materialize(model.movies.union(movie_factors)))


def warm_start(
    model: FactorModel, ratings: DataFrame, iterations: int = 3
) -> FactorModel:
    """Resume training on new ratings from the model's existing factors.

    A new user or movie is added as soon as it shares a rating with a movie or user that has factors.
    """
    settings = replace(model.update_settings(), max_iter=iterations)
    refitted = last_of(alternate(ratings, settings, start=model, stops=[iterations]))
    return replace(refitted, settings=model.settings)
