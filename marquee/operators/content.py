"""Content-based recommendations from movie genres, title words and user tags.

Users and movies are represented as token sets and scored by Jaccard similarity.
No trained model is required, so these methods also cover new users and new movies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    size,
    sort_array,
)

from marquee.functions.sets import (
    to_sorted_set,
    jaccard_similarity,
    coalesce_array,
    intersection_size,
)
from marquee.functions.text import normalize_tag, tokenize_title
from marquee.operators.joins import lookup
from marquee.operators.profiling import user_segments
from marquee.operators.ranking import top_n
from marquee.operators.search import top_users_by_jaccard, top_k_by_jaccard
from marquee.operators.tastes import (
    build_genre_catalog,
    build_genre_profiles,
    collect_seen_movies,
    build_user_profiles,
    viewers_without_history,
)
from marquee.settings import LIST_LENGTH, ListSettings
from marquee.sources.storage import materialize

TAGS_PER_MOVIE = 5


def is_content_eligible(settings: ListSettings) -> Column:
    """Return a condition that matches cold-start users with a non-empty profile."""
    return (col("n_ratings") < settings.cold_threshold) & (size("profile") > 0)


def build_cold_start_lists(
    user_profiles: DataFrame, catalog: DataFrame, settings: ListSettings
) -> DataFrame:
    """Return the unrated movies most similar to each cold-start user, including zero scores."""
    cold_profiles = user_profiles.filter(is_content_eligible(settings))
    queries = cold_profiles.select("user_id", col("profile").alias("tokens"), "seen")
    return top_k_by_jaccard(queries, catalog, settings.length)


def _match_cold_users(
    ratings: DataFrame, catalog: DataFrame, settings: ListSettings
) -> DataFrame:
    # Filter first: cold-start users have few ratings, and counting is much cheaper than
    # building profiles.
    cold_users = (
        user_segments(ratings, settings.cold_threshold)
        .filter("is_cold")
        .select("user_id")
    )
    cold_ratings = lookup(
        ratings.select("user_id", "movie_id"), cold_users, "user_id", "left_semi"
    )
    return build_cold_start_lists(
        build_user_profiles(cold_ratings, catalog), catalog, settings
    )


def recommend_content(
    ratings: DataFrame, movies: DataFrame, settings: ListSettings = ListSettings()
) -> DataFrame:
    """Recommend movies to cold-start users based on the genres of the movies they rated."""
    return _match_cold_users(ratings, build_genre_catalog(movies), settings)


def recommend_by_title_words(
    ratings: DataFrame, movies: DataFrame, settings: ListSettings = ListSettings()
) -> DataFrame:
    """Recommend movies to cold-start users by word overlap with rated titles, to find sequels."""
    catalog = movies.select("movie_id", tokenize_title(col("title")).alias("tokens"))
    return _match_cold_users(ratings, catalog, settings).filter(col("score") > 0)


def recommend_from_questionnaire(
    viewers: DataFrame, ratings: DataFrame, movies: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend movies to viewers without history based on the genres they chose at sign-up."""
    liked_genres = viewers.select(
        "user_id", to_sorted_set("liked_genres").alias("tokens")
    )
    queries = viewers_without_history(liked_genres.filter(size("tokens") > 0), ratings)
    return top_k_by_jaccard(queries, build_genre_catalog(movies), length)


def distinct_tags(movie_tags: DataFrame) -> DataFrame:
    """Normalize tags and return the deduplicated (user_id, movie_id, tag) rows."""
    normalized = movie_tags.select(
        "user_id", "movie_id", normalize_tag(col("tag_text")).alias("tag")
    )
    return normalized.dropna().filter(col("tag") != "").distinct()


def top_tags(tags: DataFrame, tags_per_movie: int = TAGS_PER_MOVIE) -> DataFrame:
    """Return each movie's top tags by user count. Expects the output of `distinct_tags`."""
    tag_counts = tags.groupBy("movie_id", "tag").agg(count("*").alias("n_users"))
    ranked_tags = top_n(
        tag_counts, ["movie_id"], [desc("n_users"), "tag"], tags_per_movie
    )
    return ranked_tags.select("movie_id", "rank", "tag", "n_users")


def recommend_by_tags(
    movie_tags: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend movies whose top tags overlap a user's tags, excluding any they tagged or rated."""
    tags = materialize(distinct_tags(movie_tags))
    catalog = materialize(
        top_tags(lookup(tags, movies.select("movie_id"), "movie_id", "left_semi"))
        .groupBy("movie_id")
        .agg(collect_list("tag").alias("tokens"))
    )
    # Tags per user are unbounded, so out-of-vocabulary tags are counted but not collected.
    vocabulary = catalog.select(explode("tokens").alias("tag")).distinct()
    user_tags = tags.select("user_id", "tag")
    user_profiles = (
        lookup(user_tags, vocabulary.withColumn("token", col("tag")), "tag", "left")
        .distinct()
        .groupBy("user_id")
        .agg(
            count("*").alias("n_tokens"),
            sort_array(collect_list("token")).alias("tokens"),
        )
        .filter(size("tokens") > 0)
    )
    history = tags.select("user_id", "movie_id").unionByName(
        ratings.select("user_id", "movie_id")
    )
    queries = user_profiles.join(
        collect_seen_movies(history, catalog), "user_id", "left"
    )
    return top_k_by_jaccard(queries, catalog, length).filter(col("score") > 0)


def compute_genre_affinity(
    entries: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each entry's genre overlap and Jaccard similarity with its user's profile."""
    pairs = entries.select("user_id", "movie_id")
    with_profile = lookup(
        pairs, build_genre_profiles(ratings, movies), "user_id", "left"
    )
    profile = coalesce_array("profile")
    genres = coalesce_array("tokens")
    return lookup(with_profile, build_genre_catalog(movies), "movie_id", "left").select(
        "user_id",
        "movie_id",
        intersection_size(profile, genres).alias("n_shared"),
        jaccard_similarity(profile, genres).alias("similarity"),
    )


def find_audience_for_new_movies(
    movies: DataFrame,
    model_movies: DataFrame,
    ratings: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top users by genre similarity for each catalog movie not in `model_movies`."""
    catalog = build_genre_catalog(movies)
    user_profiles = (
        build_user_profiles(ratings, catalog)
        .drop("n_ratings")
        .withColumnRenamed("profile", "tokens")
    )
    return top_users_by_jaccard(
        user_profiles, catalog.join(model_movies, "movie_id", "left_anti"), length
    )
