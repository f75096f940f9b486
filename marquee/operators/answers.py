"""Lookup service responses, computed in batch for a table of requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from marquee.functions.ratings import MIN_LIKED_RATING
from marquee.functions.sets import coalesce_array
from marquee.functions.text import parse_clamped_int
from marquee.operators.enrichment import build_detail_columns, with_matches
from marquee.operators.joins import is_small, lookup
from marquee.operators.lists import top_entries_per_user, entry_sort_order
from marquee.operators.ranking import top_n
from marquee.settings import LIST_LENGTH
from marquee.sources.storage import materialize

FOUND, NOT_FOUND = 200, 404
# Maximum number of recommendations per request.
MAX_LIMIT = 50
# Placeholder title and genres for a recommended movie that is missing from the catalog.
UNKNOWN = "Unknown"


def filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(col("route") == route)


def _response_status(is_found: Column) -> Column:
    return when(is_found, FOUND).otherwise(NOT_FOUND).alias("status")


def with_titles(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Left join the catalog columns, using 'Unknown' as the title and genres of unmatched movies."""
    joined = lookup(
        entries, movies.withColumn("catalogued", lit(True)), "movie_id", "left"
    )
    text_columns = {
        name: when(col("catalogued"), col(name)).otherwise(UNKNOWN)
        for name in ("title", "genres")
    }
    return joined.withColumns(text_columns).drop("catalogued")


def _get_user_entries(users: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter entries to the given distinct users. Large joins are partitioned to sort in memory."""
    if is_small(users) or is_small(entries):
        return lookup(entries, users, "user_id", "left_semi")
    # Avoid a semi join, which Spark would push below the shuffle that sizes the partitions.
    return lookup(entries, users, "user_id", most_facts=entries.count())


def _with_top_entries(requests: DataFrame, entries: DataFrame) -> DataFrame:
    limit = parse_clamped_int(col("limit_arg"), LIST_LENGTH, 1, MAX_LIMIT)
    parsed_requests = requests.select("request_id", "user_id", limit.alias("rec_limit"))
    user_entries = _get_user_entries(
        parsed_requests.select("user_id").distinct(), entries
    )
    sorted_entries = sort_array(collect_list(struct("rank", "movie_id", "score")))
    top_entries = (
        top_entries_per_user(user_entries, MAX_LIMIT)
        .groupBy("user_id")
        .agg(sorted_entries.alias("head"))
    )
    return lookup(parsed_requests, top_entries, "user_id", "left").select(
        *parsed_requests.columns,
        _response_status(isnotnull("head")),
        F.slice("head", 1, col("rec_limit")).alias("entries"),
    )


def build_list_responses(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per list request, with the user's top-ranked movies as an array.

    The requested limit defaults to 10 if it is not an integer, and is clamped to 1..50. Lists are
    truncated to 50 before the join with requests. Users with no entries get a 404 status.
    """
    responses = _with_top_entries(requests, entries)
    return responses.withColumn("movie_ids", coalesce_array("entries.movie_id")).drop(
        "entries"
    )


def build_catalog_only_responses(
    requests: DataFrame, entries: DataFrame, movies: DataFrame
) -> DataFrame:
    """Like `build_list_responses`, but drop movies not in the catalog before applying the limit."""
    catalog_entries = lookup(
        entries, movies.select("movie_id"), "movie_id", "left_semi"
    )
    return build_list_responses(requests, catalog_entries)


def _movie_detail_columns(is_found: Column, **poster_urls: str) -> list[Column]:
    columns = {
        "title": col("title"),
        "genres": col("genres"),
        **build_detail_columns(**poster_urls),
    }
    return [when(is_found, value).alias(name) for name, value in columns.items()]


def build_detailed_list_responses(
    requests: DataFrame,
    entries: DataFrame,
    movies: DataFrame,
    matches: DataFrame,
    **poster_urls: str,
) -> DataFrame:
    """Return list responses as one row per entry, with score and details. A 404 has rank 0."""
    exploded = _with_top_entries(requests, entries).select(
        "request_id", "user_id", "status", inline_outer("entries")
    )
    return with_titles(exploded, materialize(with_matches(movies, matches))).select(
        "request_id",
        "user_id",
        "status",
        zeroifnull("rank").alias("rank"),
        "movie_id",
        "score",
        *_movie_detail_columns(col("status") == FOUND, **poster_urls),
    )


def build_movie_responses(
    requests: DataFrame, movies: DataFrame, matches: DataFrame, **poster_urls: str
) -> DataFrame:
    """Return one row per movie request, with the movie's details, or nulls if it is not found."""
    movie_details = materialize(
        with_matches(movies, matches).withColumn("found", lit(True))
    )
    responses = lookup(
        requests.select("request_id", "movie_id"), movie_details, "movie_id", "left"
    )
    is_found = col("found")
    return responses.select(
        "request_id",
        "movie_id",
        _response_status(is_found),
        *_movie_detail_columns(is_found, **poster_urls),
    )


def build_all_responses(
    requests: DataFrame, entries: DataFrame, movies: DataFrame, matches: DataFrame
) -> DataFrame:
    """Union the detailed list and movie responses, tagged by route. Movie responses have rank 0."""
    list_responses = build_detailed_list_responses(
        filter_by_route(requests, "recommend"), entries, movies, matches
    )
    movie_responses = build_movie_responses(
        filter_by_route(requests, "movie"), movies, matches
    )
    lists_with_route = list_responses.select(
        "request_id", lit("recommend").alias("route"), *list_responses.columns[1:]
    )
    movie_responses = movie_responses.withColumns(
        {"route": lit("movie"), "rank": lit(0)}
    )
    return lists_with_route.unionByName(movie_responses, allowMissingColumns=True)


def serving_counts(entries: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row with the number of users with recommendations and of catalog movies."""
    user_count = entries.agg(count_distinct("user_id").alias("n_users"))
    return user_count.withColumn("n_movies", movies.agg(count("*")).scalar())


def compare_history_with_lists(
    users: DataFrame,
    ratings: DataFrame,
    entries: DataFrame,
    movies: DataFrame,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Return each given user's top liked and top recommended movies as two sections, with titles."""
    selected_users = users.select("user_id").distinct()
    # Both of a user's sections are ranked in one task, so size partitions for the combined rows.
    n_rows = ratings.count() + entries.count()

    def filter_to_selected_users(df: DataFrame) -> DataFrame:
        # Avoid a semi join, which Spark would push below the shuffle that sizes the partitions.
        return lookup(df, selected_users, "user_id", most_facts=n_rows)

    liked = (
        filter_to_selected_users(ratings.filter(col("rating") >= MIN_LIKED_RATING))
        .groupBy("user_id", "movie_id")
        .agg(F.max("rating").alias("score"), lit("history").alias("section"))
    )
    recommended = filter_to_selected_users(
        entries.select("user_id", "movie_id", "score")
    )
    sections = liked.unionByName(recommended.withColumn("section", lit("recommended")))
    top_entries = top_n(sections, ["user_id", "section"], entry_sort_order(), length)
    return with_titles(top_entries, movies).select(
        "user_id", "section", "rank", "movie_id", "score", "title", "genres"
    )
