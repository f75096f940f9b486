"""Load published files into serving tables optimized for lookup by key."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from marquee.operators.answers import (
    MAX_LIMIT,
    build_all_responses,
    serving_counts,
    with_titles,
)
from marquee.operators.enrichment import (
    build_detail_columns,
    with_details,
    with_matches,
)
from marquee.operators.joins import lookup
from marquee.operators.lists import (
    ENTRY_COLUMNS,
    top_entries_per_user,
    ordered_movie_ids,
    rank_entries,
)
from marquee.session import run_concurrently
from marquee.sources.published import Publication
from marquee.sources.tables import SCHEMAS
from marquee.sources.versioned import KeyedTable

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = "user_id bigint, movie_id bigint, score double"


class ServingTables:
    """The `recommendations` and `movies` serving tables stored in a directory.

    Each table is organized by its key, so a lookup scans little more than the rows it returns.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.recommendations = KeyedTable(
            spark, f"{folder}/recommendations", _ENTRY_SCHEMA, ["user_id"]
        )
        self.movies = KeyedTable(
            spark, f"{folder}/movies", SCHEMAS["movies"], ["movie_id"]
        )

    def load(self, publication: Publication, refresh: bool = True) -> None:
        """Load both tables. If `refresh` is false, non-empty tables are skipped.

        Readers see a table's old rows until the new ones are fully written.
        """

        def load_table(table: KeyedTable, read_source: Callable[[], DataFrame]) -> None:
            if refresh or table.read().isEmpty():
                table.replace(read_source())
                log.info("Loaded %s", table.path)
            else:
                log.info("Left %s as it is", table.path)

        load_jobs = [
            partial(load_table, self.recommendations, publication.read_lists),
            partial(load_table, self.movies, publication.read_catalog),
        ]
        run_concurrently(self._spark, load_jobs)

    def counts(self) -> DataFrame:
        """Return one row with the number of users with lists and the number of movies loaded."""
        return serving_counts(self.recommendations.read(), self.movies.read())

    def list_of(
        self, user_id: int, limit: int, matches: DataFrame | None = None
    ) -> DataFrame:
        """Return a user's top entries by rank, with title and genres. `limit` is clamped to 1..50.

        If title search `matches` are given, the entries also include poster and details.
        """
        entries = self.recommendations.read(keys=self._key("user_id", user_id))
        top_entries = top_entries_per_user(entries, max(1, min(limit, MAX_LIMIT)))
        if matches is None:
            return with_titles(top_entries, self.movies.read()).orderBy("rank")
        matched = with_titles(top_entries, with_matches(self.movies.read(), matches))
        return matched.withColumns(build_detail_columns()).drop("match").orderBy("rank")

    def movie(self, movie_id: int, matches: DataFrame | None = None) -> DataFrame:
        """Return the movie's row, if any, with poster and details when `matches` is given."""
        movie_df = self.movies.read(keys=self._key("movie_id", movie_id))
        return movie_df if matches is None else with_details(movie_df, matches)

    def answers(self, requests: DataFrame, matches: DataFrame) -> DataFrame:
        """Build the response to every list and movie request, including poster and details."""
        return build_all_responses(
            requests, self.recommendations.read(), self.movies.read(), matches
        )

    def _key(self, column: str, value: int) -> DataFrame:
        return self._spark.range(1).select(lit(value).alias(column))

    def lists(self) -> DataFrame:
        """Return one row per user: ranked movie ids, top score, and count found in the catalog."""
        catalog_ids = self.movies.read().select(
            "movie_id", lit(True).alias("catalogued")
        )
        entries = lookup(self.recommendations.read(), catalog_ids, "movie_id", "left")
        return entries.groupBy("user_id").agg(
            ordered_movie_ids().alias("movie_ids"),
            F.max("score").alias("top_score"),
            count("catalogued").alias("n_catalogued"),
        )

    def titled_entries(self) -> DataFrame:
        """Return every entry with its rank and title."""
        ranked = rank_entries(self.recommendations.read())
        return with_titles(ranked, self.movies.read()).select(*ENTRY_COLUMNS, "title")
