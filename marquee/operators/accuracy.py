"""Rating error and ranking metrics, evaluated against held-out ratings."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from marquee.functions.numbers import percent, sum_or_zero
from marquee.functions.ratings import MIN_LIKED_RATING, activity_tier
from marquee.model import FactorModel
from marquee.operators.collaborative import candidates, predict
from marquee.operators.joins import lookup
from marquee.operators.profiling import rating_counts
from marquee.operators.splitting import mark_sampled_users
from marquee.settings import LIST_LENGTH
from marquee.sources.storage import materialize


def partial_error_aggregates() -> list[Column]:
    """Return mergeable aggregates of prediction error. Null predictions count as dropped."""
    error = col("prediction") - col("rating")
    return [
        count("*").alias("n_test"),
        count_if(isnull("prediction")).alias("n_dropped"),
        F.sum(error).alias("error"),
        F.sum(error * error).alias("squared_error"),
    ]


def merge_error_aggregates() -> list[Column]:
    """Return aggregates that merge the results of `partial_error_aggregates`."""
    return [
        F.sum(name).alias(name)
        for name in ("n_test", "n_dropped", "error", "squared_error")
    ]


def with_error_metrics(error_sums: DataFrame) -> DataFrame:
    """Derive dropped_pct, rmse and mean_error from the results of `partial_error_aggregates`."""
    n_scored = col("n_test") - col("n_dropped")
    return error_sums.withColumns(
        {
            "dropped_pct": percent(col("n_dropped"), col("n_test")),
            "rmse": sqrt(try_divide("squared_error", n_scored)),
            "mean_error": try_divide("error", n_scored),
        }
    ).drop("error", "squared_error")


def evaluate_rating_error(model: FactorModel, test: DataFrame) -> DataFrame:
    """Return one row with the model's test RMSE and the number of ratings it cannot score."""
    error_sums = predict(model, test, keep_unknown=True).agg(
        *partial_error_aggregates()
    )
    return with_error_metrics(error_sums).drop("mean_error")


def evaluate_against_baseline(
    model: FactorModel, test: DataFrame, train: DataFrame
) -> DataFrame:
    """Return one row comparing the model's RMSE with a training-mean baseline on the same rows."""
    predictions = predict(model, test, keep_unknown=True).withColumn(
        "miss", col("rating") - train.agg(avg("rating")).scalar()
    )
    baseline_rmse = sqrt(avg(when(isnotnull("prediction"), col("miss") ** 2)))
    error_sums = predictions.agg(
        *partial_error_aggregates(), baseline_rmse.alias("baseline_rmse")
    )
    return with_error_metrics(error_sums).select(
        "n_test", "n_dropped", "baseline_rmse", "rmse"
    )


def evaluate_by_activity_tier(
    model: FactorModel, history: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute error metrics per activity tier, based on each user's rating count in `history`."""
    per_user = (
        predict(model, test, keep_unknown=True)
        .groupBy("user_id")
        .agg(*partial_error_aggregates())
    )
    error_sums = (
        per_user.join(rating_counts(history, "user"), "user_id", "left")
        .groupBy(activity_tier(coalesce("n_ratings", lit(0))).alias("tier"))
        .agg(count("*").alias("n_users"), *merge_error_aggregates())
    )
    return with_error_metrics(error_sums).drop("dropped_pct")


def get_relevant_pairs(
    test: DataFrame, min_rating: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return distinct liked (user_id, movie_id) pairs, the ground truth for ranking metrics."""
    return (
        test.filter(col("rating") >= min_rating)
        .select("user_id", "movie_id")
        .distinct()
    )


def collect_relevant_movies(relevant: DataFrame) -> DataFrame:
    """Collect the output of `get_relevant_pairs` into one sorted array per user."""
    return relevant.groupBy("user_id").agg(
        sort_array(collect_list("movie_id")).alias("movie_ids"),
        count("*").cast("int").alias("n_relevant"),
    )


def count_relevant(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(count("*").cast("int").alias("n_relevant"))


def ranking_metrics_per_user(
    recommendations: DataFrame,
    relevant: DataFrame,
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute precision, recall and NDCG at k for each list whose user has a relevant movie.

    `by` names extra grouping columns that distinguish multiple sets of lists. Precision divides by
    k even when a list is shorter.
    """
    hits = (
        recommendations.filter(col("rank") <= k)
        .join(relevant.withColumn("is_hit", lit(True)), ["user_id", "movie_id"], "left")
        # Keep rank 1 so that lists with no hits survive, and drop other misses before the shuffle.
        .filter(col("is_hit") | (col("rank") == 1))
        .groupBy(*by, "user_id")
        .agg(
            count("is_hit").cast("int").alias("n_hits"),
            sum_or_zero(when(col("is_hit"), 1 / log2(col("rank") + 1))).alias("gain"),
        )
    )
    ideal_dcg_by_count = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(ideal_dcg_by_count, least("n_relevant", lit(k)))
    return hits.join(count_relevant(relevant), "user_id").select(
        *by,
        "user_id",
        "n_relevant",
        "n_hits",
        (col("n_hits") / k).alias(f"precision_at_{k}"),
        (col("n_hits") / col("n_relevant")).alias(f"recall_at_{k}"),
        (col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def ranking_metrics(
    recommendations: DataFrame,
    relevant: DataFrame,
    k: int = LIST_LENGTH,
    by: Sequence[str] = (),
) -> DataFrame:
    """Average `ranking_metrics_per_user` over users and report the user count."""
    metric_cols = [f"{metric}_at_{k}" for metric in ("precision", "recall", "ndcg")]
    return (
        ranking_metrics_per_user(recommendations, relevant, k, by)
        .groupBy(*by)
        .agg(
            count("*").alias("n_users"),
            *[avg(name).alias(name) for name in metric_cols],
        )
    )


def model_ranking_metrics(
    model: FactorModel, test: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute `ranking_metrics` for a model's raw top k, including already rated movies."""
    relevant = get_relevant_pairs(test)
    return ranking_metrics(candidates(model, k, relevant), relevant, k)


def sampled_ranking_metrics(
    model: FactorModel, test: DataFrame, k: int = LIST_LENGTH, **sampling_options
) -> DataFrame:
    """Estimate `model_ranking_metrics` from the users sampled by `mark_sampled_users`."""
    users = materialize(mark_sampled_users(test, **sampling_options))
    sample = lookup(
        test, users.filter("is_sampled").select("user_id"), "user_id", "left_semi"
    )
    return (
        model_ranking_metrics(model, sample, k)
        .select(
            users.agg(count("*")).scalar().alias("n_test_users"),
            users.agg(count_if("is_sampled")).scalar().alias("n_sampled"),
            "*",
        )
        .withColumnRenamed("n_users", "n_scored")
    )


def pooled_precision_recall(
    recommendations: DataFrame,
    test: DataFrame,
    k: int = LIST_LENGTH,
    min_rating: float = MIN_LIKED_RATING,
) -> DataFrame:
    """Return one row with precision and recall at k, micro-averaged over all test users and rows."""
    top_k = recommendations.filter(col("rank") <= k).select(
        "user_id", "movie_id", "rank"
    )
    counts = (
        test.groupBy("user_id", "movie_id")
        .agg(count_if(col("rating") >= min_rating).alias("n_liked"))
        .join(top_k, ["user_id", "movie_id"], "left")
        .agg(
            count_distinct("user_id").alias("n_users"),
            sum_or_zero("n_liked").alias("n_relevant"),
            sum_or_zero(when(isnotnull("rank"), col("n_liked"))).alias("n_hits"),
        )
    )
    return counts.withColumns(
        {
            f"precision_at_{k}": col("n_hits") / greatest(k * col("n_users"), lit(1)),
            f"recall_at_{k}": col("n_hits") / greatest("n_relevant", lit(1)),
        }
    )
