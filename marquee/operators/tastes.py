"""User profiles: one row per user summarizing what they have rated.

A profile's arrays hold only distinct tokens and catalog movies, and are partially aggregated before
the shuffle. Even for a user with a third of all ratings, the cost is bounded by the catalog size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, size
from pyspark.sql.types import ArrayType, StructType

from marquee.functions.sets import parse_genres, collect_union
from marquee.kernels.arrays import append_profiles
from marquee.operators.joins import is_small, lookup


def build_genre_catalog(movies: DataFrame) -> DataFrame:
    """Return (movie_id, tokens), using each movie's set of genres as its tokens."""
    return movies.select("movie_id", parse_genres("genres").alias("tokens"))


def build_user_profiles(
    ratings: DataFrame, catalog: DataFrame, other_movies: DataFrame | None = None
) -> DataFrame:
    """Build (user_id, n_ratings, profile, seen) with a single shuffle of the ratings.

    `profile` is the union of the rated movies' tokens, regardless of rating value. `seen` holds the
    rated movies that could be recommended: those in the catalog or in `other_movies`.

    Tokens are several times larger than ids. When the ratings are large and the catalog can be
    broadcast, only ids are shuffled and each user's tokens are looked up afterwards.
    """
    if other_movies is not None:
        extra_movies = other_movies.select("movie_id").join(
            catalog, "movie_id", "left_anti"
        )
        catalog = catalog.unionByName(extra_movies, allowMissingColumns=True)
    known_movies = catalog.withColumn("known_id", col("movie_id"))
    pairs = ratings.select("user_id", "movie_id")
    by_user = lookup(pairs, known_movies, "movie_id", "left").groupBy("user_id")
    n_ratings = count("*").alias("n_ratings")
    seen = collect_set("known_id").alias("seen")
    if is_small(pairs) or not is_small(known_movies):
        return by_user.agg(n_ratings, collect_union("tokens").alias("profile"), seen)
    profiles = _with_profile(by_user.agg(n_ratings, seen), catalog)
    return profiles.select("user_id", "n_ratings", "profile", "seen")


def _with_profile(users: DataFrame, catalog: DataFrame) -> DataFrame:
    token_sets = catalog.groupBy("movie_id").agg(
        collect_union("tokens").alias("tokens")
    )
    broadcast_tokens = users.sparkSession.sparkContext.broadcast(token_sets.toArrow())
    profile_type = ArrayType(token_sets.schema["tokens"].dataType.elementType)
    schema = StructType(list(users.schema)).add("profile", profile_type)
    return users.mapInArrow(
        lambda batches: append_profiles(batches, broadcast_tokens.value), schema
    )


def combine_tastes(tastes: DataFrame) -> DataFrame:
    """Merge user profiles built from different subsets of the ratings."""
    return tastes.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        collect_union("profile").alias("profile"),
        collect_union("seen").alias("seen"),
    )


def build_genre_profiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (user_id, profile) for users who rated at least one movie with genres."""
    profiles = build_user_profiles(ratings, build_genre_catalog(movies))
    return profiles.filter(size("profile") > 0).select("user_id", "profile")


def collect_seen_movies(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Return (user_id, seen), where `seen` lists the given movies found in the user's history."""
    pairs = history.select("user_id", "movie_id")
    seen_pairs = lookup(pairs, movies.select("movie_id"), "movie_id", "left_semi")
    return seen_pairs.groupBy("user_id").agg(collect_set("movie_id").alias("seen"))


def viewers_without_history(viewers: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the viewers who have no ratings."""
    return viewers.join(ratings.select("user_id").distinct(), "user_id", "left_anti")
