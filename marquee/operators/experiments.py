"""Offline experiments that compare recommendation methods on held-out ratings.

Lists are built from `history` only, so movies rated in `test` remain eligible for recommendation.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from marquee.functions.numbers import sum_or_zero
from marquee.model import FactorModel
from marquee.operators.accuracy import (
    count_relevant,
    ranking_metrics_per_user,
    ranking_metrics,
    get_relevant_pairs,
)
from marquee.operators.blending import blend, hybrid_pools, model_lists
from marquee.operators.collaborative import recommend_als, generate_unseen_candidates
from marquee.operators.content import build_cold_start_lists, recommend_content
from marquee.operators.joins import repartition_bounded, lookup
from marquee.operators.list_quality import coverage, diversity
from marquee.operators.lists import top_entries_per_user, union_with_source
from marquee.operators.popularity import recommend_from_ranking, mean_ratings_by_movie
from marquee.operators.profiling import user_segments
from marquee.operators.tastes import build_genre_catalog, build_user_profiles
from marquee.settings import LIST_LENGTH, ListSettings
from marquee.sources.storage import materialize


def _build_labels_df(
    df: DataFrame, column_name: str, labels: Sequence[str]
) -> DataFrame:
    """Build one row per label, so methods with no recommendations still appear in a comparison."""
    return df.sparkSession.tvf.explode(lit(list(labels))).toDF(column_name)


def _filter_model_users(model: FactorModel, users: DataFrame) -> FactorModel:
    user_ids = users.select("user_id").distinct()
    return replace(model, users=model.users.join(user_ids, "user_id", "left_semi"))


def sweep_alpha(
    model: FactorModel,
    history: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    alphas: Sequence[float] = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Compute accuracy, coverage and diversity for the default lists and each hybrid alpha.

    The variants share one pass over the history, one hybrid candidate pool and one set of
    content-based lists.
    """
    default_settings = ListSettings(length)
    hybrid_settings = [
        ListSettings(length, hybrid=True, alpha=float(alpha)) for alpha in alphas
    ]
    names_by_alpha = {
        settings.alpha: f"hybrid_{settings.alpha}" for settings in hybrid_settings
    }
    variants = ["default", *names_by_alpha.values()]
    # Tag entries with their index in `variants`, which is cheaper to shuffle than the name.
    hybrid_index = array_position(lit(list(names_by_alpha)), col("alpha")).cast("int")
    variant_indices = lit(list(range(len(variants))))

    catalog = build_genre_catalog(movies)
    user_profiles = materialize(build_user_profiles(history, catalog, model.movies))
    hybrid_lists = blend(
        hybrid_pools(model, user_profiles, catalog, hybrid_settings[0]),
        list(names_by_alpha),
        length,
    )
    content_lists = build_cold_start_lists(user_profiles, catalog, default_settings)
    lists = materialize(
        model_lists(model, user_profiles, default_settings)
        .withColumn("variant", lit(0))
        .unionByName(hybrid_lists.withColumn("variant", hybrid_index).drop("alpha"))
        .unionByName(content_lists.withColumn("variant", explode(variant_indices)))
        .drop("score")
    )
    by, n_entries = ["variant"], lists.count()
    # Each metric shuffles the narrow rows once, into partitions that sort without spilling.
    lists_by_pair = repartition_bounded(lists, ["user_id", "movie_id"], n_entries)
    relevant = repartition_bounded(
        get_relevant_pairs(test), ["user_id", "movie_id"], n_entries
    )
    lists_by_user = repartition_bounded(lists, ["user_id"], n_entries)
    return (
        lists.sparkSession.tvf.explode(variant_indices)
        .toDF("variant")
        .join(ranking_metrics(lists_by_pair, relevant, length, by), by, "left")
        .join(coverage(lists, movies, by).select(*by, "coverage_pct"), by, "left")
        .join(diversity(lists_by_user, movies, by).select(*by, "diversity"), by, "left")
        .withColumn("variant", lit(variants)[col("variant")])
        .fillna(0, ["n_users", "coverage_pct", "diversity"])
    )


def compare_cold_start_methods(
    model: FactorModel,
    history: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    settings: ListSettings = ListSettings(),
    min_count: int = 20,
) -> DataFrame:
    """Compare ALS, content-based and popularity recommendations on the same cold-start users.

    A user with no recommendations from a method counts as a miss for that method. `min_count` is
    the minimum number of ratings a movie needs to be included in the popularity baseline.
    """
    k = settings.length
    relevant = get_relevant_pairs(test)
    cold_users = user_segments(history, settings.cold_threshold).filter("is_cold")
    eval_users = materialize(
        cold_users.join(count_relevant(relevant), "user_id").select("user_id")
    )
    eval_history = materialize(
        lookup(
            history.select("user_id", "movie_id"), eval_users, "user_id", "left_semi"
        )
    )
    seen = eval_history.groupBy("user_id").agg(collect_set("movie_id").alias("seen"))
    lists = union_with_source(
        als=recommend_als(
            _filter_model_users(model, eval_users), eval_history, settings
        ),
        content=recommend_content(eval_history, movies, settings),
        popular=recommend_from_ranking(
            seen, mean_ratings_by_movie(history, min_count), k
        ),
    ).withColumnRenamed("source", "method")

    n_users = lit(eval_users.count()).cast("bigint")
    metric_names = [f"precision_at_{k}", f"recall_at_{k}"]
    metric_sums = (
        ranking_metrics_per_user(lists, relevant, k, ["method"])
        .groupBy("method")
        .agg(
            count("*").alias("n_served"),
            *[F.sum(c).alias(c) for c in ["n_hits", *metric_names]],
        )
    )
    return (
        _build_labels_df(lists, "method", ["als", "content", "popular"])
        .join(metric_sums, "method", "left")
        .fillna(0)
        .select(
            "method",
            n_users.alias("n_users"),
            "n_served",
            "n_hits",
            *[try_divide(name, n_users).alias(name) for name in metric_names],
        )
    )


def measure_overfetch_shortfall(
    model: FactorModel,
    history: DataFrame,
    pool_sizes: Sequence[int] = (10, 20, 30, 50),
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Count the users left with a short or empty list at each candidate pool size.

    Candidates are generated once, for the largest pool. At a given size, a list is complete if its
    entry at rank `length` is within the pool, and non-empty if its first entry is.
    """
    entries = generate_unseen_candidates(model, history, length, max(pool_sizes))

    def build_pool_stats(pool_size: int):
        in_pool = col("pool_rank") <= pool_size
        return struct(
            lit(pool_size).alias("pool_size"),
            count_if(in_pool).alias("n_entries"),
            count_if(in_pool & (col("rank") == 1)).alias("n_started"),
            count_if(in_pool & (col("rank") == length)).alias("n_complete"),
        )

    n_users = col("n_users")
    return (
        entries.agg(array(*map(build_pool_stats, pool_sizes)).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("n_users", model.users.agg(count("*")).scalar())
        .select(
            "pool_size",
            n_users,
            (n_users - col("n_complete")).alias("n_short"),
            (n_users - col("n_started")).alias("n_empty"),
            try_divide("n_entries", n_users).alias("mean_length"),
        )
    )


def compare_lists(
    lists_a: DataFrame, lists_b: DataFrame, relevant: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return a one-row paired comparison of two sets of lists over the users present in both.

    `mean_gain` is the mean difference in precision@k (B minus A).
    """
    paired_hits = (
        ranking_metrics_per_user(
            union_with_source(a=lists_a, b=lists_b), relevant, k, ["source"]
        )
        .groupBy("user_id")
        .pivot("source", ["a", "b"])
        .max("n_hits")
        .dropna()
    )
    hit_diff = col("b") - col("a")
    return paired_hits.agg(
        count("*").alias("n_users"),
        sum_or_zero("a").alias("hits_a"),
        sum_or_zero("b").alias("hits_b"),
        count_if(hit_diff < 0).alias("wins_a"),
        count_if(hit_diff > 0).alias("wins_b"),
        (avg(hit_diff) / k).alias("mean_gain"),
        try_divide(stddev_samp(hit_diff) / k, sqrt(count("*"))).alias("std_error"),
    )


def compare_with_served(
    model: FactorModel,
    served: DataFrame,
    history: DataFrame,
    test: DataFrame,
    settings: ListSettings = ListSettings(),
) -> DataFrame:
    """Run `compare_lists` with the served lists as A and the model's lists as B."""
    relevant = get_relevant_pairs(test)
    challenger = recommend_als(_filter_model_users(model, relevant), history, settings)
    baseline = top_entries_per_user(served, settings.length)
    return compare_lists(baseline, challenger, relevant, settings.length)
