"""Schemas and readers for the movie rating service's Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.ratings import is_valid_rating
from marquee.model import FactorModel
from marquee.sources import storage

_LINE_FIELDS = "line_id bigint, folder string, file_name string, line_no bigint"

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp",
    "movies": "movie_id bigint, title string, genres string",
    "viewers": (
        "user_id bigint, gender string, age_band int, occupation int, zip_code string, "
        "liked_genres array<string>"
    ),
    "movie_tags": "user_id bigint, movie_id bigint, tag_text string, tagged_at timestamp",
    "rating_lines": f"{_LINE_FIELDS}, raw_line string",
    "movie_lines": f"{_LINE_FIELDS}, raw_line binary",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
    "served_recs": "user_id bigint, movie_id bigint, pred_rating double",
    "api_requests": (
        "request_id bigint, requested_at timestamp, route string, user_id bigint, "
        "movie_id bigint, limit_arg string, elapsed_ms double"
    ),
    "rating_events": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
        "received_at timestamp"
    ),
    "title_searches": (
        "search_id bigint, searched_at timestamp, query_text string, outcome string, "
        "hits array<struct<external_id: bigint, poster_path: string, overview: string, "
        "release_date: string, vote_average: double>>"
    ),
    "trial_answers": (
        "request_id bigint, requested_at timestamp, trial string, arm string, user_id bigint, "
        "rank int, movie_id bigint"
    ),
    "trial_ratings": (
        "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
    ),
}


@dataclass(frozen=True)
class Tables:
    """Reads tables stored under `folder` as NAME.parquet, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, f"{self.folder}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, without any filtering."""
        path = storage.escape_glob(f"{self.folder}/{name}.parquet")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
        """Read a table as a stream that picks up new files as they arrive."""
        if not self.has(name):
            raise FileNotFoundError(f"No table {name}.parquet in {self.folder}")
        # The file stream source requires a directory unless the path is a glob.
        pattern = f"{storage.escape_glob(self.folder)}/{{{name}.parquet}}"
        reader = self.spark.readStream.schema(SCHEMAS[name])
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
            pattern
        )

    def ratings(self) -> DataFrame:
        """Return the valid historical ratings, without deduplicating."""
        return self.read("ratings").filter(is_valid_rating())

    def events(self) -> DataFrame:
        """Return the valid rating events, deduplicated by event_id."""
        return (
            self.read("rating_events")
            .filter(is_valid_rating())
            .dropDuplicates(["event_id"])
        )

    def movies(self) -> DataFrame:
        return self.read("movies")

    def served(self) -> DataFrame:
        """Return the served recommendations as (user_id, movie_id, score)."""
        return self.read("served_recs").withColumnRenamed("pred_rating", "score")

    def model(self) -> FactorModel:
        """Load the model from the user and movie factor tables."""
        return FactorModel(self.read("user_factors"), self.read("movie_factors"))
