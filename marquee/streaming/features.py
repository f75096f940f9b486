"""Per-user features updated incrementally from the rating event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marquee.functions.ratings import COLD_START_THRESHOLD
from marquee.functions.sets import format_genres, collect_union
from marquee.operators.joins import lookup
from marquee.operators.tastes import build_genre_catalog
from marquee.streaming.job import StreamingJob, valid_events

_SCHEMA = "user_id bigint, n_ratings bigint, stars double, last_rated_at timestamp, profile array<string>"


def _combine(features: DataFrame) -> DataFrame:
    return features.groupBy("user_id").agg(
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("stars").alias("stars"),
        F.max("last_rated_at").alias("last_rated_at"),
        collect_union("profile").alias("profile"),
    )


class UserFeatures(StreamingJob):
    """Maintains each user's rating count, mean, cold-start flag, last rating time and genres.

    The rating history is read once to initialize the table. After that, each micro-batch reads and
    upserts only the users it contains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self._history = history
        self._catalog = build_genre_catalog(movies)
        self.features = self.keyed_table("features", _SCHEMA, ["user_id"])

    def _summarize(self, ratings_df: DataFrame) -> DataFrame:
        rating_features_df = lookup(
            ratings_df, self._catalog, "movie_id", "left"
        ).select(
            "user_id",
            lit(1).alias("n_ratings"),
            col("rating").alias("stars"),
            col("rated_at").alias("last_rated_at"),
            col("tokens").alias("profile"),
        )
        return _combine(rating_features_df)

    def prepare(self) -> None:
        self.features.start_with(lambda: self._summarize(self._history))

    def transform(self, events: DataFrame) -> DataFrame:
        return valid_events(events)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        self.features.merge(self._summarize(batch_df), _combine, version)

    def result(self) -> DataFrame:
        return self.features.read().select(
            "user_id",
            "n_ratings",
            (col("stars") / col("n_ratings")).alias("mean_rating"),
            (col("n_ratings") < COLD_START_THRESHOLD).alias("is_cold"),
            "last_rated_at",
            format_genres("profile").alias("profile"),
        )
