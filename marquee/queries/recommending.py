"""ALS, content-based and popularity recommendation queries, and post-processing of served lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from marquee.functions.sets import format_genres
from marquee.operators import collaborative, content, lists, popularity
from marquee.operators.blending import lists_with_fallbacks
from marquee.operators.refit import union_ratings
from marquee.operators.tastes import build_genre_profiles
from marquee.plans import upkeep
from marquee.settings import LIST_LENGTH
from marquee.sources.storage import new_scratch_path
from marquee.sources.tables import Tables


def recommend_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 ALS recommendations per user, excluding movies they have rated."""
    tables = Tables(spark, data_dir)
    return collaborative.recommend_als(tables.model(), tables.ratings())


def recommend_als_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact top 10 unrated movies, with no limit on the candidate pool."""
    tables = Tables(spark, data_dir)
    return collaborative.generate_unseen_candidates(
        tables.model(), tables.ratings(), LIST_LENGTH, pool=None
    )


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's genre profile from the distinct genres of the movies they rated."""
    tables = Tables(spark, data_dir)
    return build_genre_profiles(tables.ratings(), tables.movies()).select(
        "user_id",
        format_genres("profile").alias("profile"),
        size("profile").alias("n_genres"),
    )


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 tags per movie by distinct user count."""
    return content.top_tags(
        content.distinct_tags(Tables(spark, data_dir).read("movie_tags"))
    )


def recommend_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated movies by genre similarity to users with fewer than five ratings."""
    tables = Tables(spark, data_dir)
    return content.recommend_content(tables.ratings(), tables.movies())


def recommend_by_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to cold-start users by word overlap with the titles they rated."""
    tables = Tables(spark, data_dir)
    return content.recommend_by_title_words(tables.ratings(), tables.movies())


def recommend_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies whose top tags match the tags each user has applied."""
    tables = Tables(spark, data_dir)
    return content.recommend_by_tags(
        tables.read("movie_tags"), tables.ratings(), tables.movies()
    )


def recommend_from_questionnaire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies to users with no ratings, based on their questionnaire genres."""
    tables = Tables(spark, data_dir)
    viewers = tables.read("viewers")
    return content.recommend_from_questionnaire(
        viewers, tables.ratings(), tables.movies()
    )


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 movies by mean rating to users with no ratings."""
    tables = Tables(spark, data_dir)
    return popularity.recommend_popular(tables.read("viewers"), tables.ratings())


def recommend_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to users with no ratings the top-rated movies for their gender and age band."""
    tables = Tables(spark, data_dir)
    viewers = tables.read("viewers")
    return popularity.recommend_by_demographics(
        viewers, tables.ratings(), tables.movies()
    )


def recommend_with_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for every user from the first source that has any.

    The fallback order is served list, genre profile, questionnaire, then top-rated movies.
    """
    tables = Tables(spark, data_dir)
    viewers = tables.read("viewers")
    return lists_with_fallbacks(
        viewers, tables.served(), tables.ratings(), tables.movies()
    )


def audience_for_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users whose genre profiles best match each movie missing from the saved model."""
    tables = Tables(spark, data_dir)
    return content.find_audience_for_new_movies(
        tables.movies(), tables.model().movies, tables.ratings()
    )


def list_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity between each served recommendation and the user's genre profile."""
    tables = Tables(spark, data_dir)
    return content.compute_genre_affinity(
        tables.served(), tables.ratings(), tables.movies()
    )


def prune_seen_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 served movies, excluding those rated in the history or events."""
    tables = Tables(spark, data_dir)
    all_ratings = union_ratings(tables.ratings(), tables.events())
    return lists.top_entries_per_user(lists.exclude_seen(tables.served(), all_ratings))


def normalize_list_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale served scores per user so that they can be blended."""
    return lists.scale_scores(Tables(spark, data_dir).served()).drop("score")


def override_cold_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served lists with cold-start users' lists replaced by genre-based ones."""
    tables = Tables(spark, data_dir)
    path = new_scratch_path(spark)
    return upkeep.override_cold_users(
        tables.served(), tables.ratings(), tables.movies(), path
    )
