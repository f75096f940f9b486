"""Enrich catalog movies with display features and metadata from logged title searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    min_by,
    size,
    struct,
    when,
)

from marquee.functions.numbers import sum_or_zero
from marquee.functions.sets import genre_list
from marquee.functions.text import display_title, release_year, search_title
from marquee.operators.joins import lookup

POSTER_BASE_URL = "https://img.example/w500"
DEFAULT_POSTER_URL = "/static/default_poster.jpg"


def extract_title_features(movies: DataFrame) -> DataFrame:
    """Extract each movie's search title, display title, release year and primary genre."""
    title = col("title")
    return movies.select(
        "movie_id",
        search_title(title).alias("search_title"),
        display_title(title).alias("display_title"),
        release_year(title).alias("release_year"),
        get(genre_list("genres"), 0).alias("primary_genre"),
    )


def _is_successful_search() -> Column:
    return (col("outcome") == "ok") & (size("hits") > 0)


def get_first_matches(searches: DataFrame) -> DataFrame:
    """Return (search_title, match) with the top hit of each query's earliest successful search.

    Unsuccessful searches are filtered out first, so they cannot mask a later success.
    """
    match = min_by(get("hits", 0), struct("searched_at", "search_id"))
    return (
        searches.filter(_is_successful_search())
        .groupBy(col("query_text").alias("search_title"))
        .agg(match.alias("match"))
    )


def with_matches(movies: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `match` by left-joining on search title. It is null for unmatched movies."""
    with_search_title = movies.withColumn("search_title", search_title(col("title")))
    return lookup(with_search_title, matches, "search_title", "left").drop(
        "search_title"
    )


def build_detail_columns(
    poster_base_url: str = POSTER_BASE_URL, default_poster_url: str = DEFAULT_POSTER_URL
) -> dict[str, Column]:
    """Build display columns from the `match` struct, with defaults for missing values."""
    match = col("match")
    poster_url = when(
        match.poster_path != "", concat(lit(poster_base_url), match.poster_path)
    )
    return {
        "poster_url": poster_url.otherwise(default_poster_url),
        "overview": coalesce(match.overview, lit("")),
        "release_date": coalesce(match.release_date, lit("")),
        "vote_average": coalesce(match.vote_average, lit(0.0)),
    }


def with_details(
    movies: DataFrame, matches: DataFrame, **poster_urls: str
) -> DataFrame:
    """Add the columns from `build_detail_columns` to a DataFrame with a `title` column."""
    return (
        with_matches(movies, matches)
        .withColumns(build_detail_columns(**poster_urls))
        .drop("match")
    )


def enrich_movies(
    movies: DataFrame, matches: DataFrame, **poster_urls: str
) -> DataFrame:
    """Return each movie's external ID and the columns from `build_detail_columns`."""
    detail_columns = [
        column.alias(name)
        for name, column in build_detail_columns(**poster_urls).items()
    ]
    return with_matches(movies, matches).select(
        "movie_id", "match.external_id", *detail_columns
    )


def build_retry_queue(
    movies: DataFrame, searches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return search titles with no successful search, with their failure and list entry counts."""
    entry_counts = entries.groupBy("movie_id").agg(count("*").alias("n_entries"))
    title_counts = (
        movies.select("movie_id", search_title(col("title")).alias("search_title"))
        .filter(col("search_title") != "")
        .join(entry_counts, "movie_id", "left")
        .groupBy("search_title")
        .agg(count("*").alias("n_movies"), sum_or_zero("n_entries").alias("n_entries"))
    )
    attempts = searches.groupBy(col("query_text").alias("search_title")).agg(
        count_if(_is_successful_search()).alias("n_found"),
        count_if(col("outcome") == "ok").alias("n_empty"),
        count_if(col("outcome") != "ok").alias("n_failed"),
        F.max("searched_at").alias("last_tried_at"),
    )
    with_attempts = title_counts.join(attempts, "search_title", "left").fillna(0)
    return with_attempts.filter(col("n_found") == 0).drop("n_found")
