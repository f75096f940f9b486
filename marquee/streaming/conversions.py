"""Attribute ratings of recommended movies to the recommendation requests that led to them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from marquee.operators.answers import filter_by_route
from marquee.operators.joins import as_of_join, lookup
from marquee.sources.storage import materialize
from marquee.streaming.job import StreamingJob, valid_events

_RATINGS_SCHEMA = "event_id bigint, user_id bigint, movie_id bigint, rating double, rated_at timestamp"
_REQUESTS_SCHEMA = "request_id bigint, user_id bigint, requested_at timestamp"
_CONVERSIONS_SCHEMA = (
    "event_id bigint, request_id bigint, user_id bigint, movie_id bigint, rating double, "
    "delay_seconds double"
)


def _filter_by_user_and_time_range(
    log_df: DataFrame,
    log_time_col: str,
    batch_df: DataFrame,
    batch_time_col: str,
    margin: timedelta,
) -> DataFrame:
    """Filter `log_df` to the users and time range of `batch_df`, widening the range by `margin`."""
    time_micros = unix_micros(batch_time_col)
    margin_micros = margin // timedelta(microseconds=1)
    start, end = batch_df.agg(
        F.min(time_micros) - margin_micros, F.max(time_micros) + margin_micros
    ).first()
    # Literal bounds can be pushed down, so Parquet statistics skip files outside the range.
    bounds = [timestamp_micros(lit(bound).cast("bigint")) for bound in (start, end)]
    users_df = batch_df.select("user_id").distinct()
    return lookup(
        log_df.filter(col(log_time_col).between(*bounds)),
        users_df,
        "user_id",
        "left_semi",
    )


class RatingConversions(StreamingJob):
    """Attributes each rating of a served movie to the user's latest prior recommendation request.

    `within` sets the attribution window. A stream-stream join would drop rows behind the watermark
    and pair every rating from a high-volume user with every one of their requests. Instead, both
    streams are appended to tables, and each micro-batch uses an as-of join to attribute its own
    ratings and any previously stored ratings that its requests could match.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        served: DataFrame,
        within: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._served, self._within = served, within
        self.listed = self.keyed_table(
            "listed", "user_id bigint, movie_id bigint", ["user_id"]
        )
        self.ratings = self.append_table("ratings", _RATINGS_SCHEMA)
        self.requests = self.append_table("requests", _REQUESTS_SCHEMA)
        self.credits = self.keyed_table("credits", _CONVERSIONS_SCHEMA, ["event_id"])

    def prepare(self) -> None:
        self.listed.start_with(lambda: self._served)

    def transform(self, events: DataFrame, requests: DataFrame) -> DataFrame:
        ratings_df = valid_events(events.dropna(subset="rated_at")).select(
            self.ratings.schema.names
        )
        requests_df = (
            filter_by_route(requests, "recommend")
            .select(self.requests.schema.names)
            .dropna()
        )
        return ratings_df.unionByName(requests_df, allowMissingColumns=True)

    def absorb(self, batch_df: DataFrame, version: int) -> None:
        ratings_df = batch_df.filter(isnotnull("event_id"))
        requests_df = batch_df.filter(isnull("event_id"))
        served_ratings_df = lookup(
            ratings_df,
            self.listed.read(keys=ratings_df),
            ["user_id", "movie_id"],
            "left_semi",
        )
        self.ratings.append(served_ratings_df, version)
        self.requests.append(requests_df, version)

        prior_ratings_df = self.ratings.read(as_of=version - 1)
        affected_ratings_df = _filter_by_user_and_time_range(
            prior_ratings_df, "rated_at", requests_df, "requested_at", self._within
        )
        pending_ratings_df = materialize(
            self.ratings.added_in(version).unionByName(affected_ratings_df)
        )
        candidate_requests_df = _filter_by_user_and_time_range(
            self.requests.read(),
            "requested_at",
            pending_ratings_df,
            "rated_at",
            self._within,
        )
        attributed_df = as_of_join(
            pending_ratings_df,
            candidate_requests_df,
            "user_id",
            "rated_at",
            "requested_at",
            self._within,
        )
        delay_seconds = (unix_micros("rated_at") - unix_micros("requested_at")) / 1e6
        self.credits.upsert(
            attributed_df.withColumn("delay_seconds", delay_seconds), version
        )

    def result(self) -> DataFrame:
        return self.credits.read()
