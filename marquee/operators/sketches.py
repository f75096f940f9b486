"""Approximate statistics from mergeable sketches, for data too large to profile exactly each run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    year,
)

from marquee.functions.numbers import sum_or_zero
from marquee.functions.ratings import is_finite
from marquee.functions.times import to_utc_date
from marquee.operators.profiling import rating_counts

# 2^16 HyperLogLog buckets give a standard error of about 0.4%.
_HLL_BITS = 16
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def approx_distinct_by_year(ratings: DataFrame) -> DataFrame:
    """Count ratings and approximate distinct users and movies per UTC year, 'undated' and 'all'."""
    period = coalesce(year(to_utc_date("rated_at")).cast("string"), lit("undated"))
    by_period = ratings.groupBy(period.alias("period")).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        hll_sketch_agg("movie_id", _HLL_BITS).alias("movies"),
    )
    overall = by_period.agg(
        lit("all").alias("period"),
        sum_or_zero("n_ratings").alias("n_ratings"),
        hll_union_agg("users").alias("users"),
        hll_union_agg("movies").alias("movies"),
    )
    return by_period.unionByName(overall).select(
        "period",
        "n_ratings",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate("movies").alias("n_movies"),
    )


def activity_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the number of ratings per user and per movie."""

    def compute_quantiles(entity: str) -> DataFrame:
        fractions = [percentile / 100 for percentile in percentiles]
        summary = rating_counts(ratings, entity).agg(
            count("*").alias("n_values"),
            percentile_approx("n_ratings", fractions, _PERCENTILE_ACCURACY).alias(
                "found"
            ),
        )
        exploded_percentiles = posexplode(lit(list(percentiles))).alias(
            "index", "percentile"
        )
        return summary.select("*", exploded_percentiles).select(
            lit(f"per_{entity}").alias("subject"),
            "percentile",
            "n_values",
            get("found", col("index")).alias("n_ratings"),
        )

    return compute_quantiles("user").unionByName(compute_quantiles("movie"))


def find_hot_keys(ratings: DataFrame, min_share: float = 0.0035) -> DataFrame:
    """Return users and movies with at least `min_share` of the ratings: (side, id, n_ratings).

    A Misra-Gries pass finds a few hundred candidate keys with no false negatives. A second pass
    counts each candidate exactly and groups all other keys together. This avoids a shuffle by user.
    """
    frequent_items = ratings.freqItems(
        ["user_id", "movie_id"], support=0.9 * min_share
    ).first()

    def build_key(entity: str) -> Column:
        id_col = col(f"{entity}_id")
        candidate_id = when(
            id_col.isin(frequent_items[f"{entity}_id_freqItems"]), id_col
        )
        return struct(lit(entity).alias("side"), candidate_id.alias("id"))

    keys = ratings.select(inline(array(build_key("user"), build_key("movie"))))
    threshold = min_share * F.sum("n_ratings").over(Window.partitionBy("side"))
    counts = (
        keys.groupBy("side", "id")
        .agg(count("*").alias("n_ratings"))
        .withColumn("bar", threshold)
    )
    return counts.filter(isnotnull("id") & (col("n_ratings") >= col("bar"))).drop("bar")


def latency_percentiles(
    requests: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return approximate response time percentiles for each UTC day and route."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("elapsed_ms", fractions, _PERCENTILE_ACCURACY)
    return (
        requests.filter(is_finite("elapsed_ms"))
        .groupBy(to_utc_date("requested_at").alias("request_date"), "route")
        .agg(
            count("*").alias("n_requests"),
            *[
                estimates[index].alias(f"p{pct}_ms")
                for index, pct in enumerate(percentiles)
            ],
        )
    )
