"""Rating thresholds, validation rules and hash bucketing shared by all jobs."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when

# Users with fewer ratings are cold-start users: there is too little data for the factor model.
COLD_START_THRESHOLD = 5
# Ratings at or above this value count as a like.
MIN_LIKED_RATING = 3.5
# Minimum and maximum star rating.
RATING_SCALE = (0.5, 5.0)
# Activity tiers as (label, minimum rating count).
ACTIVITY_TIERS = (
    ("new (0)", 0),
    ("cold (<5)", 1),
    ("warm (5-19)", 5),
    ("hot (20-49)", 20),
    ("very hot (50+)", 50),
)

# Hash constants for data splits and A/B assignment: one MINSTD generator step on a combined id.
_USER_STRIDE = 1000003
_MULTIPLIER = 48271
_MODULUS = 2147483647


def is_finite(col_name: str) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    value = col(col_name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating. The rating range is not validated."""
    return (
        col("user_id").isNotNull() & col("movie_id").isNotNull() & is_finite("rating")
    )


def verdict() -> Column:
    """Return the rejection reason for a rating row, or 'accepted' if it is valid."""
    return (
        when(col("user_id").isNull(), "missing_user")
        .when(col("movie_id").isNull(), "missing_movie")
        .when(~is_finite("rating"), "bad_rating")
        .otherwise("accepted")
    )


def _user_hash(salt: Column) -> Column:
    """Hash `user_id` with `salt`, applying the modulus first so 64-bit ids cannot overflow."""
    modulus = lit(_MODULUS).cast("bigint")
    combined_key = pmod("user_id", modulus) * _USER_STRIDE + pmod(salt, modulus)
    return combined_key % modulus * _MULTIPLIER % modulus


def user_movie_hash_bucket() -> Column:
    """Return a deterministic bucket from 0 to 99 based on `user_id` and `movie_id`."""
    return _user_hash(col("movie_id")) % 100


def user_hash_bucket(seed: int) -> Column:
    """Return a deterministic bucket from 0 to 99 based on `user_id` and the seed.

    The hash is squared; otherwise changing the seed would only shift all users by the same offset.
    """
    hashed = _user_hash(lit(seed))
    return hashed * hashed % _MODULUS % 100


def activity_tier(n_ratings: Column) -> Column:
    """Return the activity tier label for a rating count."""
    return coalesce(
        *[
            when(n_ratings >= min_count, label)
            for label, min_count in reversed(ACTIVITY_TIERS)
        ]
    )
