"""Recommendations of top-rated movies for users with little or no history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    posexplode,
    size,
    sort_array,
    struct,
)

from marquee.functions.sets import coalesce_array
from marquee.operators.joins import lookup
from marquee.operators.lists import ENTRY_COLUMNS, entry_sort_order
from marquee.operators.ranking import top_n
from marquee.operators.tastes import viewers_without_history
from marquee.settings import LIST_LENGTH
from marquee.sources.storage import materialize


def mean_ratings_by_movie(
    ratings: DataFrame, min_count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean rating (`score`) and count for movies with at least `min_count` ratings."""
    return (
        ratings.groupBy(*by, "movie_id")
        .agg(avg("rating").alias("score"), count("*").alias("n_ratings"))
        .filter(col("n_ratings") >= min_count)
    )


def _top_ranked_entries(ranking: DataFrame, limit: int) -> Column:
    entry = struct((-col("score")).alias("place"), "movie_id", "score", "n_ratings")
    top_movies = ranking.orderBy(*entry_sort_order()).limit(limit)
    return top_movies.agg(sort_array(collect_list(entry))).scalar()


def recommend_from_ranking(
    users: DataFrame, ranking: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top-ranked movies to each user, excluding any in the optional `seen` column.

    The ranking is truncated to the most rows any user could need before it is attached to users.
    """
    if "seen" in users.columns:
        seen = coalesce_array("seen")
        limit = length + (users.agg(F.max(size(seen))).first()[0] or 0)
        candidates = F.slice("head", 1, length + size(seen))
        eligible = F.filter(
            candidates, lambda entry: ~array_contains(seen, entry.movie_id)
        )
    else:
        limit, eligible = length, col("head")
    return (
        users.withColumn("head", _top_ranked_entries(ranking, limit))
        .select(
            "user_id", posexplode(F.slice(eligible, 1, length)).alias("index", "entry")
        )
        .select("user_id", (col("index") + 1).alias("rank"), "entry.*")
        .select(*ENTRY_COLUMNS, "n_ratings")
    )


def recommend_popular(
    viewers: DataFrame,
    ratings: DataFrame,
    length: int = LIST_LENGTH,
    min_count: int = 1,
) -> DataFrame:
    """Recommend the movies with the highest mean rating to viewers without history."""
    new_users = viewers_without_history(viewers.select("user_id"), ratings)
    return recommend_from_ranking(
        new_users, mean_ratings_by_movie(ratings, min_count), length
    )


def recommend_by_demographics(
    viewers: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    segment_columns: Sequence[str] = ("gender", "age_band"),
    length: int = LIST_LENGTH,
    min_count: int = 5,
) -> DataFrame:
    """Recommend each demographic segment's top-rated catalog movies to its viewers without history.

    Segment columns are matched using null-safe equality.
    """
    viewer_segments = viewers.select("user_id", struct(*segment_columns).alias("peers"))
    segment_ratings = lookup(
        ratings.select("user_id", "movie_id", "rating"), viewer_segments, "user_id"
    )
    mean_ratings = mean_ratings_by_movie(segment_ratings, min_count, ["peers"]).join(
        movies, "movie_id", "left_semi"
    )
    segment_rankings = materialize(
        top_n(mean_ratings, ["peers"], entry_sort_order(), length)
    )
    lists = lookup(
        viewers_without_history(viewer_segments, ratings), segment_rankings, "peers"
    )
    return lists.select(*ENTRY_COLUMNS, "n_ratings")
