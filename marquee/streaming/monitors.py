"""Streaming health metrics for the saved model and the lookup service.

Both monitors join their stream to a table that grows with the number of users. The join runs per
micro-batch, where hot keys can be split, and only aggregates are kept between batches.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, try_divide, when

from marquee.functions.ratings import is_finite
from marquee.functions.times import to_utc_date, truncate_to_utc_hour
from marquee.model import FactorModel
from marquee.operators.accuracy import (
    merge_error_aggregates,
    partial_error_aggregates,
    with_error_metrics,
)
from marquee.operators.collaborative import predict
from marquee.operators.joins import lookup
from marquee.sources.tables import SCHEMAS
from marquee.streaming.job import StreamingJob, valid_events


class ModelErrorMonitor(StreamingJob):
    """Tracks the model's RMSE and the fraction of unscorable events per UTC arrival date."""

    _SCHEMA = "received_date date, n_test bigint, n_dropped bigint, error double, squared_error double"

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self._model = replace(model, settings=model.update_settings())
        self.users = self.keyed_table("users", SCHEMAS["user_factors"], ["user_id"])
        self.days = self.keyed_table("days", self._SCHEMA, ["received_date"])

    def prepare(self) -> None:
        self.users.start_with(lambda: self._model.users)

    def transform(self, events: DataFrame) -> DataFrame:
        received_date = to_utc_date("received_at").alias("received_date")
        return valid_events(events).select(
            received_date, "user_id", "movie_id", "rating"
        )

    @staticmethod
    def _combine(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("received_date").agg(*merge_error_aggregates())

    def absorb(self, batch: DataFrame, version: int) -> None:
        model = replace(self._model, users=self.users.read(keys=batch))
        predictions = predict(model, batch, keep_unknown=True)
        partial_aggs = predictions.groupBy("received_date").agg(
            *partial_error_aggregates()
        )
        self.days.merge(partial_aggs, self._combine, version)

    def result(self) -> DataFrame:
        metrics = with_error_metrics(self.days.read())
        return metrics.withColumnRenamed("n_test", "n_events").drop("mean_error")


class RequestMonitor(StreamingJob):
    """Tracks request volume, not-found responses and latency per route and UTC hour."""

    _SCHEMA = (
        "hour_start timestamp, route string, n_requests bigint, n_not_found bigint, "
        "n_timed bigint, total_ms double, max_ms double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, served: DataFrame, movies: DataFrame
    ):
        super().__init__(spark, folder)
        self._users = served.select("user_id", lit(True).alias("has_list"))
        self._movies = movies.select("movie_id", lit(True).alias("catalogued"))
        self.users = self.keyed_table(
            "users", "user_id bigint, has_list boolean", ["user_id"]
        )
        self.hours = self.keyed_table("hours", self._SCHEMA, ["hour_start", "route"])

    def prepare(self) -> None:
        self.users.start_with(self._users.distinct)

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests.select(
            truncate_to_utc_hour("requested_at").alias("hour_start"),
            "route",
            "user_id",
            "movie_id",
            when(is_finite("elapsed_ms"), col("elapsed_ms")).alias("ms"),
        )

    @staticmethod
    def _combine(partial_aggs: DataFrame) -> DataFrame:
        sum_columns = ("n_requests", "n_not_found", "n_timed", "total_ms")
        return partial_aggs.groupBy("hour_start", "route").agg(
            *[F.sum(name).alias(name) for name in sum_columns],
            F.max("max_ms").alias("max_ms")
        )

    def absorb(self, batch: DataFrame, version: int) -> None:
        enriched = lookup(batch, self.users.read(keys=batch), "user_id", "left")
        enriched = lookup(enriched, self._movies, "movie_id", "left")
        list_not_found = (col("route") == "recommend") & isnull("has_list")
        movie_not_found = (col("route") == "movie") & isnull("catalogued")
        partial_aggs = enriched.groupBy("hour_start", "route").agg(
            count("*").alias("n_requests"),
            count_if(list_not_found | movie_not_found).alias("n_not_found"),
            count("ms").alias("n_timed"),
            F.sum("ms").alias("total_ms"),
            F.max("ms").alias("max_ms"),
        )
        self.hours.merge(partial_aggs, self._combine, version)

    def result(self) -> DataFrame:
        mean_ms = try_divide("total_ms", "n_timed").alias("mean_ms")
        return self.hours.read().select(
            "hour_start", "route", "n_requests", "n_not_found", mean_ms, "max_ms"
        )
