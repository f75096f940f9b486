"""Deterministic train/test splits and samples.

Rows are assigned by hashing their ids, so the result is the same on every run and cluster, and
duplicate ratings of a (user, movie) pair cannot leak from the training set into the test set.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, pmod, xxhash64

from marquee.functions.ratings import user_movie_hash_bucket
from marquee.functions.times import is_rated_since

TRAIN_PERCENT = 80
# Default start of the test period: the saved model's training cutoff date.
TEST_PERIOD_START = datetime(2024, 1, 1, tzinfo=UTC)

_SAMPLE_RESOLUTION = 1_000_000


def _is_test(train_percent: int, seed: int | None) -> Column:
    return (
        user_movie_hash_bucket() if seed is None else _pair_hash_bucket(100, seed)
    ) >= train_percent


def _pair_hash_bucket(n_buckets: int, seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "user_id", "movie_id"), lit(n_buckets))


def mark_test_rows(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int | None = None
) -> DataFrame:
    """Add an `is_test` flag to the ratings.

    Each `seed` gives a different split. Without a seed, the split uses a portable hash based on
    plain integer arithmetic, which any other tool can reproduce.
    """
    return ratings.withColumn("is_test", _is_test(train_percent, seed))


def split_at_random(
    ratings: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), using the same assignment as `mark_test_rows`."""
    is_test = _is_test(train_percent, seed)
    return ratings.filter(~is_test), ratings.filter(is_test)


def split_by_time(
    ratings: DataFrame, start: datetime = TEST_PERIOD_START
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), where train has the rows that are undated or dated before `start`."""
    return ratings.filter(~is_rated_since(start)), ratings.filter(is_rated_since(start))


def split_into_folds(
    ratings: DataFrame, n_folds: int, seed: int
) -> list[tuple[DataFrame, DataFrame]]:
    """Return a (train, validation) pair for each cross-validation fold."""
    fold = _pair_hash_bucket(n_folds, seed)
    return [
        (ratings.filter(fold != i), ratings.filter(fold == i)) for i in range(n_folds)
    ]


def mark_sampled_users(
    test: DataFrame, fraction: float = 0.2, keep_all_up_to: int = 10_000, seed: int = 42
) -> DataFrame:
    """Return each test user with an `is_sampled` flag. Small populations are sampled in full."""
    users = test.select("user_id").distinct()
    bucket = pmod(xxhash64(lit(seed), "user_id"), lit(_SAMPLE_RESOLUTION))
    keep_all = users.agg(count("*") <= keep_all_up_to).scalar()
    return users.withColumn(
        "is_sampled", keep_all | (bucket < fraction * _SAMPLE_RESOLUTION)
    )
