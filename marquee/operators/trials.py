"""A/B tests of two sets of recommendation lists: arm assignment and conversion analysis."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    lower,
    pmod,
    size,
    sqrt,
    trim,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from marquee.functions.ratings import (
    MIN_LIKED_RATING,
    is_valid_rating,
    user_hash_bucket,
)
from marquee.model import FactorModel
from marquee.operators.collaborative import candidates
from marquee.operators.joins import lookup
from marquee.operators.lists import (
    ENTRY_COLUMNS,
    top_entries_per_user,
    union_with_source,
)
from marquee.settings import LIST_LENGTH
from marquee.sources.storage import materialize

CONTROL, CANDIDATE = "control", "candidate"
EXPERIMENT_LIST_SCHEMA = (
    "user_id bigint, arm string, rank int, movie_id bigint, score double"
)

# The z-score beyond which a difference is significant at the two-sided 5% level.
_Z_CRITICAL_VALUE = 1.96


def assign_arm(seed: int, share: int) -> Column:
    """Assign `share` percent of ids to the candidate arm. Raising it moves no user to control."""
    if not 0 <= share <= 100:
        raise ValueError(f"share must be between 0 and 100, got {share}")
    return when(user_hash_bucket(seed) < share, CANDIDATE).otherwise(CONTROL)


def build_experiment_lists(
    control: DataFrame, candidate: DataFrame, seed: int, share: int
) -> DataFrame:
    """Return the entries of the assigned `arm` for each user who has a ranked list in both arms."""
    arm = assign_arm(seed, share).alias("arm")

    def select_arm_entries(
        arm_name: str, arm_lists: DataFrame, other_lists: DataFrame
    ) -> DataFrame:
        eligible = other_lists.filter((arm == arm_name) & (col("rank") == 1))
        entries = arm_lists.filter(arm == arm_name).join(
            eligible, "user_id", "left_semi"
        )
        return entries.select("user_id", arm, *ENTRY_COLUMNS[1:])

    return select_arm_entries(CONTROL, control, candidate).union(
        select_arm_entries(CANDIDATE, candidate, control)
    )


def trial_readout(
    impressions: DataFrame,
    ratings: DataFrame,
    attribution_window: timedelta = timedelta(days=4),
) -> DataFrame:
    """Compute conversions for each arm of each trial.

    A user converts by liking a movie within `attribution_window` of first being shown it.
    `impressions` holds the entries shown, as (trial, arm, user_id, requested_at, movie_id). The
    user is the unit of analysis, so duplicate rows and high-activity accounts carry no extra
    weight. Users who received no list count as not converted. Users exposed to both arms are
    excluded and counted in `n_mixed`. Rows with a null user or an unknown arm are ignored.
    """
    first_impressions = materialize(
        impressions.withColumn("arm", lower(trim("arm")))
        .filter(col("arm").isin(CONTROL, CANDIDATE) & isnotnull("user_id"))
        .groupBy("trial", "arm", "user_id", "movie_id")
        .agg(F.min("requested_at").alias("shown_at"))
    )
    delay_micros = unix_micros("rated_at") - unix_micros("shown_at")
    likes = ratings.filter(is_valid_rating() & (col("rating") >= MIN_LIKED_RATING))
    hits = (
        lookup(
            likes.select("user_id", "movie_id", "rated_at"),
            first_impressions,
            ["user_id", "movie_id"],
        )
        .filter(
            delay_micros.between(0, attribution_window // timedelta(microseconds=1))
        )
        .groupBy("trial", "user_id")
        .agg(count_distinct("movie_id").alias("n_hits"))
    )
    in_one_arm = size("arms") == 1
    arm_stats = (
        first_impressions.groupBy("trial", "user_id")
        .agg(collect_set("arm").alias("arms"))
        .join(hits, ["trial", "user_id"], "left")
        .withColumn("arm", explode("arms"))
        .groupBy("trial", "arm")
        .agg(
            count_if(in_one_arm).alias("n_users"),
            count_if(~in_one_arm).alias("n_mixed"),
            count_if(in_one_arm & (col("n_hits") > 0)).alias("n_converted"),
        )
    )
    return _with_z_test(arm_stats, "trial")


def ab_test_readout(
    list_requests: DataFrame,
    events: DataFrame,
    served: DataFrame,
    model: FactorModel,
    experiment: str = "served-or-saved",
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Split live users between the served lists and a model's lists, and compare conversion rates.

    This is an offline replay. Every user was actually shown the served lists, so the model is only
    credited with organic likes and the verdict is biased towards the served arm. For an experiment
    in which both arms were shown, see `trial_readout`.

    A user is enrolled at their first list request, provided that both arms have a list for them,
    and is assigned by a hash of their id and the experiment name. They convert if they later like
    a movie on their arm's list. The user is the unit of analysis, so a high-activity shared account
    carries no extra weight. Each arm's row has its `lift` in conversion rate over the other arm, a
    pooled two-proportion `z_score`, and the verdict 'better', 'worse' or 'undecided'.
    """
    in_control = pmod(xxhash64(lit(experiment), "user_id"), lit(2)) == 0
    enrolled_users = materialize(
        list_requests.groupBy("user_id")
        .agg(count("*").alias("n_requests"), F.min("requested_at").alias("entered_at"))
        .join(model.users, "user_id", "left_semi")
        .join(served.select("user_id").distinct(), "user_id", "left_semi")
    )
    lists = union_with_source(
        served=top_entries_per_user(served.filter(in_control), length),
        model=candidates(model, length, enrolled_users.filter(~in_control)),
    )
    # The client timestamp may be null or ahead due to clock skew, so cap it at the ingestion time.
    likes = (
        events.filter(col("rating") >= MIN_LIKED_RATING)
        .groupBy("user_id", "movie_id")
        .agg(F.max(least("rated_at", "received_at")).alias("liked_at"))
    )
    arm_stats = (
        lists.join(likes, ["user_id", "movie_id"], "left")
        .join(enrolled_users, "user_id")
        .groupBy("user_id", col("source").alias("arm"), "n_requests")
        .agg(count_if(col("liked_at") >= col("entered_at")).alias("n_hits"))
        .groupBy("arm")
        .agg(
            count("*").alias("n_users"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_hits").alias("n_hits"),
            count_if(col("n_hits") > 0).alias("n_converted"),
        )
    )
    all_arms = arm_stats.sparkSession.tvf.explode(lit(["served", "model"])).toDF("arm")
    return _with_z_test(all_arms.join(arm_stats, "arm", "left").fillna(0))


def _with_z_test(arm_stats: DataFrame, *group_cols: str) -> DataFrame:
    """Add two-proportion z-test results to the two rows of each experiment."""
    n_users = col("n_users")
    n_converted = col("n_converted")
    total_users, total_converted = (
        F.sum(c).over(Window.partitionBy(*group_cols)) for c in (n_users, n_converted)
    )
    rate = try_divide(n_converted, n_users)
    pooled_rate = try_divide(total_converted, total_users)
    lift = rate - try_divide(total_converted - n_converted, total_users - n_users)
    inverse_size_sum = try_divide(
        total_users, n_users.cast("double") * (total_users - n_users)
    )
    std_error = sqrt(pooled_rate * (1 - pooled_rate) * inverse_size_sum)
    z_score = col("z_score")
    verdict = when(z_score > _Z_CRITICAL_VALUE, "better").when(
        z_score < -_Z_CRITICAL_VALUE, "worse"
    )
    return (
        arm_stats.withColumns(
            {"conversion_rate": rate, "lift": lift, "std_error": std_error}
        )
        .withColumn("z_score", try_divide("lift", "std_error"))
        .withColumn("verdict", verdict.otherwise("undecided"))
    )
