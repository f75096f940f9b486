"""Factories that connect each streaming job to its source tables and return (job, input streams)."""

from pyspark.sql import DataFrame

from marquee.sources.tables import Tables
from marquee.streaming.conversions import RatingConversions
from marquee.streaming.features import UserFeatures
from marquee.streaming.fine_tuning import ModelFineTuner
from marquee.streaming.ingest import RatingIngest
from marquee.streaming.job import StreamingJob
from marquee.streaming.monitors import ModelErrorMonitor, RequestMonitor
from marquee.streaming.refresh import ListRefresher
from marquee.streaming.trending import TrendingMovies

JobWithStreams = tuple[StreamingJob, list[DataFrame]]


def ingest(tables: Tables, folder: str) -> JobWithStreams:
    return RatingIngest(tables.spark, folder), [tables.stream("rating_events")]


def user_features(tables: Tables, folder: str) -> JobWithStreams:
    job = UserFeatures(tables.spark, folder, tables.ratings(), tables.movies())
    return job, [tables.stream("rating_events")]


def refresh_lists(tables: Tables, folder: str) -> JobWithStreams:
    inputs = tables.ratings(), tables.served(), tables.movies(), tables.model()
    return ListRefresher(tables.spark, folder, *inputs), [
        tables.stream("rating_events")
    ]


def trending(tables: Tables, folder: str) -> JobWithStreams:
    return TrendingMovies(tables.spark, folder), [tables.stream("rating_events")]


def model_error(tables: Tables, folder: str) -> JobWithStreams:
    return ModelErrorMonitor(tables.spark, folder, tables.model()), [
        tables.stream("rating_events")
    ]


def request_monitor(tables: Tables, folder: str) -> JobWithStreams:
    job = RequestMonitor(tables.spark, folder, tables.served(), tables.movies())
    return job, [tables.stream("api_requests")]


def conversions(tables: Tables, folder: str) -> JobWithStreams:
    job = RatingConversions(tables.spark, folder, tables.served())
    return job, [tables.stream("rating_events"), tables.stream("api_requests")]


def fine_tune(tables: Tables, folder: str) -> JobWithStreams:
    job = ModelFineTuner(tables.spark, folder, tables.ratings(), tables.model())
    return job, [tables.stream("rating_events")]


STREAMING_JOBS = {
    "ingest": ingest,
    "user-features": user_features,
    "refresh-lists": refresh_lists,
    "trending": trending,
    "model-error": model_error,
    "request-monitor": request_monitor,
    "conversions": conversions,
    "fine-tune": fine_tune,
}
