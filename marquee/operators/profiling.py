"""Exact profiling statistics for a rating history: size, skew and data quality.

Except for `audit`, these operators expect valid ratings and do not deduplicate their input.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    stddev_samp,
    trunc,
    try_divide,
)

from marquee.functions.numbers import percent, sum_or_zero
from marquee.functions.ratings import (
    COLD_START_THRESHOLD,
    RATING_SCALE,
    activity_tier,
    is_finite,
    is_valid_rating,
)
from marquee.functions.times import to_utc_date
from marquee.operators.grouping import shuffle_with_counts
from marquee.operators.joins import lookup
from marquee.operators.ranking import add_running_totals


def rating_counts(ratings: DataFrame, entity: str) -> DataFrame:
    """Count ratings per `entity`, which is either "user" or "movie"."""
    return ratings.groupBy(f"{entity}_id").agg(count("*").alias("n_ratings"))


def dataset_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with the user, movie and rating counts and the rating matrix sparsity."""
    counts = ratings.agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count("*").alias("n_ratings"),
    )
    matrix_size = col("n_users").cast("double") * col("n_movies")
    return counts.withColumn(
        "sparsity_pct", 100 * (1 - try_divide("n_ratings", matrix_size))
    )


def user_segments(
    ratings: DataFrame, threshold: int = COLD_START_THRESHOLD
) -> DataFrame:
    """Return each user's rating count and whether it is below the cold-start threshold."""
    return rating_counts(ratings, "user").withColumn(
        "is_cold", col("n_ratings") < threshold
    )


def cold_start_share(
    ratings: DataFrame, threshold: int = COLD_START_THRESHOLD
) -> DataFrame:
    """Return one row with the count and percentage of cold-start users."""
    n_cold = count_if("is_cold")
    n_users = count("*")
    return user_segments(ratings, threshold).agg(
        n_cold.alias("n_cold"),
        n_users.alias("n_users"),
        percent(n_cold, greatest(n_users, lit(1))).alias("cold_pct"),
    )


def distributions(ratings: DataFrame) -> DataFrame:
    """Compute summary statistics for rating values, ratings per user and ratings per movie."""

    def describe(subject: str, df: DataFrame, column_name: str) -> DataFrame:
        value = col(column_name).cast("double")
        return df.agg(
            lit(subject).alias("subject"),
            count("*").alias("n_values"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        describe("rating", ratings, "rating")
        .unionByName(describe("per_user", rating_counts(ratings, "user"), "n_ratings"))
        .unionByName(
            describe("per_movie", rating_counts(ratings, "movie"), "n_ratings")
        )
    )


def activity_tiers(ratings: DataFrame) -> DataFrame:
    """Return the count and percentage of users in each activity tier."""
    tier_counts = (
        rating_counts(ratings, "user")
        .groupBy(activity_tier(col("n_ratings")).alias("tier"))
        .agg(count("*").alias("n_users"))
    )
    total_users = tier_counts.agg(F.sum("n_users")).scalar()
    return tier_counts.withColumn(
        "pct", F.round(percent(col("n_users"), total_users), 2)
    )


def movie_skew(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank rated movies by descending rating count, with each one's share and cumulative share."""
    counts = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"), count_distinct("user_id").alias("n_users")
    )
    ranked = add_running_totals(
        counts,
        [desc("n_ratings"), "movie_id"],
        {"rank": lit(1), "held": col("n_ratings")},
    )
    return lookup(
        ranked, movies.select("movie_id", "title"), "movie_id", "left"
    ).select(
        "movie_id",
        "title",
        col("rank").cast("int"),
        "n_ratings",
        "n_users",
        percent(col("n_ratings"), col("held_total")).alias("share_pct"),
        percent(col("held"), col("held_total")).alias("cumulative_pct"),
    )


def monthly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute rating count, user counts and mean rating per UTC month, skipping null timestamps."""
    user_months = (
        ratings.filter(col("rated_at").isNotNull())
        .groupBy(
            "user_id", trunc(to_utc_date("rated_at"), "month").alias("month_start")
        )
        .agg(count("*").alias("n"), F.sum("rating").alias("stars"))
    )
    # The per-user and global windows both have at most one row per calendar month in a partition.
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    monthly_stats = (
        user_months.withColumn("is_first", col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum("n").alias("n_ratings"),
            count("*").alias("n_users"),
            count_if("is_first").alias("n_new_users"),
            (F.sum("stars") / F.sum("n")).alias("mean_rating"),
        )
    )
    running_window = Window.orderBy("month_start")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    volume = F.sum("n_ratings")
    return monthly_stats.withColumn(
        "cumulative_pct", percent(volume.over(running_window), volume.over(full_window))
    )


def audit(raw_ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Run data quality checks on raw ratings and return (check_name, n_rows).

    Covers both the invalid rows dropped on load and the suspect rows that are kept. A row can
    match several checks. Checks listed after 'usable' apply only to valid rows.
    """
    is_valid = is_valid_rating()
    row_checks = {
        "all_rows": lit(True),
        "missing_user": isnull("user_id"),
        "missing_movie": isnull("movie_id"),
        "bad_rating": ~is_finite("rating"),
        "usable": is_valid,
        "off_scale": is_valid & ~col("rating").between(*RATING_SCALE),
        "missing_time": is_valid & isnull("rated_at"),
    }
    totals = raw_ratings.agg(
        *[count_if(condition).alias(name) for name, condition in row_checks.items()]
    )
    valid_ratings = raw_ratings.filter(is_valid)

    def count_orphans(entity: str, dimension: DataFrame) -> DataFrame:
        return (
            rating_counts(valid_ratings, entity)
            .join(dimension, f"{entity}_id", "left_anti")
            .select("n_ratings")
        )

    def count_duplicates(*keys: str) -> DataFrame:
        groups = shuffle_with_counts(valid_ratings.select(*keys), keys).groupBy(*keys)
        return groups.agg((F.sum("count") - 1).alias("n_ratings"))

    grouped_checks = {
        "unknown_user": count_orphans("user", viewers),
        "unknown_movie": count_orphans("movie", movies),
        "exact_repeat": count_duplicates(*valid_ratings.columns),
        "repeated_pair": count_duplicates("user_id", "movie_id"),
    }
    counts = [
        df.agg(lit(name), sum_or_zero("n_ratings"))
        for name, df in grouped_checks.items()
    ]
    return reduce(
        DataFrame.union,
        counts,
        totals.unpivot([], list(row_checks), "check_name", "n_rows"),
    )
