"""Streaming top-N ranking of the most rated movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, max_by

from marquee.operators.ranking import top_n
from marquee.settings import LIST_LENGTH
from marquee.streaming.job import StreamingJob, valid_events

_SCHEMA = "window_start timestamp, rank int, movie_id bigint, n_ratings bigint, mean_rating double"


class TrendingMovies(StreamingJob):
    """Ranks movies by rating count in sliding UTC windows. Late events are never dropped."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: str = "24 hours",
        slide: str = "6 hours",
        length: int = LIST_LENGTH,
    ):
        super().__init__(spark, folder)
        self._window = F.window("rated_at", window, slide)
        self._length = length
        self.chart = self.keyed_table("chart", _SCHEMA, ["window_start"])

    def transform(self, events: DataFrame) -> DataFrame:
        return (
            valid_events(events)
            .groupBy(self._window, "movie_id")
            .agg(count("*").alias("n_ratings"), avg("rating").alias("mean_rating"))
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )

    def _rerank(self, counts: DataFrame) -> DataFrame:
        # Counts only increase, so a movie's highest count is its latest, and a movie in neither the
        # current top N nor the batch cannot have entered the top N.
        latest_counts = counts.groupBy("window_start", "movie_id").agg(
            F.max("n_ratings").alias("n_ratings"),
            max_by("mean_rating", "n_ratings").alias("mean_rating"),
        )
        return top_n(
            latest_counts,
            ["window_start"],
            [desc("n_ratings"), "movie_id"],
            self._length,
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.chart.merge(batch.withColumn("rank", lit(None)), self._rerank, version)

    def result(self) -> DataFrame:
        return self.chart.read()
