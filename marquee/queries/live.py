"""Streaming queries, each of which runs a job until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.storage import new_scratch_path
from marquee.sources.tables import Tables
from marquee.streaming import wiring


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[[Tables, str], wiring.JobWithStreams],
) -> DataFrame:
    job, streams = build_job(Tables(spark, data_dir), new_scratch_path(spark))
    return job.catch_up(*streams)


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated rating events, each marked as accepted or with its rejection reason."""
    return _run_streaming_job(spark, data_dir, wiring.ingest)


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current rating count, mean rating, cold-start flag and genre profile."""
    return _run_streaming_job(spark, data_dir, wiring.user_features)


def stream_refresh_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user's served recommendations whenever they submit a rating."""
    return _run_streaming_job(spark, data_dir, wiring.refresh_lists)


def stream_trending_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 movies by rating count in each 24-hour sliding window."""
    return _run_streaming_job(spark, data_dir, wiring.trending)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's daily RMSE and the percentage of events it cannot score."""
    return _run_streaming_job(spark, data_dir, wiring.model_error)


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request count, not-found count and latency per route."""
    return _run_streaming_job(spark, data_dir, wiring.request_monitor)


def stream_rating_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratings of recommended movies made within 24 hours after a recommendation request."""
    return _run_streaming_job(spark, data_dir, wiring.conversions)


def stream_fine_tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved model's factors on each micro-batch of rating events."""
    return _run_streaming_job(spark, data_dir, wiring.fine_tune)
