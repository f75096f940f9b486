"""Exact and approximate profiling queries for the ratings and the request log."""

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import profiling, sketches
from marquee.sources.tables import Tables


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, rated movies and ratings, and compute the sparsity of the rating matrix."""
    return profiling.dataset_stats(Tables(spark, data_dir).ratings())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as cold-start or warm by rating count."""
    return profiling.user_segments(Tables(spark, data_dir).ratings())


def cold_start_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of users with too few ratings for the ALS model."""
    return profiling.cold_start_share(Tables(spark, data_dir).ratings())


def rating_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for rating values, ratings per user and ratings per movie."""
    return profiling.distributions(Tables(spark, data_dir).ratings())


def activity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket users into four activity tiers to quantify the cold-start problem."""
    return profiling.activity_tiers(Tables(spark, data_dir).ratings())


def movie_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how skewed rating counts are toward popular movies."""
    tables = Tables(spark, data_dir)
    return profiling.movie_skew(tables.ratings(), tables.movies())


def monthly_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rating count, user count and mean rating to detect temporal split bias."""
    return profiling.monthly_rating_stats(Tables(spark, data_dir).ratings())


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid ratings that are dropped on load and suspect ratings that are retained."""
    tables = Tables(spark, data_dir)
    return profiling.audit(
        tables.read("ratings"), tables.movies(), tables.read("viewers")
    )


def approx_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per year and overall."""
    return sketches.approx_distinct_by_year(Tables(spark, data_dir).ratings())


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie."""
    return sketches.activity_quantiles(Tables(spark, data_dir).ratings())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies with a large enough share of ratings to cause data skew."""
    return sketches.find_hot_keys(Tables(spark, data_dir).ratings())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily median and tail latency per route."""
    return sketches.latency_percentiles(Tables(spark, data_dir).read("api_requests"))
