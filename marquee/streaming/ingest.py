"""Ingestion of the rating event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marquee.functions.ratings import is_finite, verdict
from marquee.sources.tables import SCHEMAS
from marquee.streaming.job import StreamingJob, deduplicate_events


class RatingIngest(StreamingJob):
    """Appends valid events to `ratings` for the next training run, and the rest to `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['rating_events']}, verdict string"
        self.ratings = self.append_table("ratings", schema)
        self.quarantine = self.append_table("quarantine", schema)

    def transform(self, events: DataFrame) -> DataFrame:
        finite_rating = when(is_finite("rating"), col("rating"))
        return deduplicate_events(events).withColumns(
            {"verdict": verdict(), "rating": finite_rating}
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        is_accepted = col("verdict") == "accepted"
        self.ratings.append(batch.filter(is_accepted), version)
        self.quarantine.append(batch.filter(~is_accepted), version)

    def result(self) -> DataFrame:
        return self.ratings.read().union(self.quarantine.read()).drop("received_at")
