"""Test the error bounds of sketches and samples, and the verdicts of A/B test readouts."""

import math
from datetime import UTC, datetime, timedelta

import pytest

from marquee.model import FactorModel
from marquee.operators.accuracy import ranking_metrics_per_user, get_relevant_pairs
from marquee.operators.collaborative import candidates
from marquee.operators.splitting import mark_sampled_users, split_by_time
from marquee.operators.trials import ab_test_readout
from marquee.queries import evaluating, profiling
from marquee.sources.tables import SCHEMAS, Tables
from tests.support import assert_same_rows, create_dataframe, to_sorted_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _to_pandas(df):
    return df.toArrow().to_pandas()


def _assert_near_percentile(estimate, values, percentile: int) -> None:
    assert (values == estimate).any()
    assert 100 * (values < estimate).mean() <= percentile + 0.5
    assert 100 * (values <= estimate).mean() >= percentile - 0.5


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ratings = _to_pandas(Tables(spark, data_dir).ratings())
    years = (
        ratings.rated_at.dt.tz_convert("UTC").dt.year.astype("Int64").astype("string")
    )
    ratings_by_period = {
        **dict(list(ratings.groupby(years.fillna("undated")))),
        "all": ratings,
    }
    estimates = to_sorted_rows(profiling.approx_dataset_stats(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(ratings_by_period)
    for period, n_ratings, n_users, n_movies in estimates:
        assert n_ratings == len(ratings_by_period[period])
        assert n_users == pytest.approx(
            ratings_by_period[period].user_id.nunique(), rel=0.05, abs=2
        )
        assert n_movies == pytest.approx(
            ratings_by_period[period].movie_id.nunique(), rel=0.05, abs=2
        )


def test_activity_quantiles_are_within_half_a_percentile(spark, data_dir):
    ratings = _to_pandas(Tables(spark, data_dir).ratings())
    estimates = to_sorted_rows(profiling.approx_activity_quantiles(spark, data_dir))
    assert len(estimates) == 10
    for subject, percentile, n_values, estimate in estimates:
        counts = ratings[f"{subject.removeprefix('per_')}_id"].value_counts()
        assert n_values == len(counts)
        _assert_near_percentile(estimate, counts, percentile)


def test_hot_keys_include_all_frequent_keys_and_no_infrequent_keys(spark, data_dir):
    ratings = _to_pandas(Tables(spark, data_dir).ratings())
    hot_keys = {
        row[:2]: row[2]
        for row in to_sorted_rows(profiling.approx_hot_keys(spark, data_dir))
    }
    exact_counts = {
        (key_type, key): count
        for key_type in ("user", "movie")
        for key, count in ratings[f"{key_type}_id"].value_counts().items()
    }
    assert all(
        key in hot_keys
        for key, count in exact_counts.items()
        if count >= 0.004 * len(ratings)
    )
    assert all(
        exact_counts[key] == count >= 0.003 * len(ratings)
        for key, count in hot_keys.items()
    )


def test_latency_percentiles_are_within_half_a_percentile(spark, data_dir):
    requests = _to_pandas(Tables(spark, data_dir).read("api_requests"))
    valid_requests = requests[requests.elapsed_ms.abs() < math.inf]
    groups = valid_requests.groupby(
        [valid_requests.requested_at.dt.tz_convert("UTC").dt.date, "route"]
    ).elapsed_ms
    estimates = to_sorted_rows(profiling.approx_latency_percentiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for day, route, n_requests, *latencies in estimates:
        assert n_requests == len(groups.get_group((day, route)))
        for estimate, percentile in zip(latencies, (50, 95, 99), strict=True):
            _assert_near_percentile(
                estimate, groups.get_group((day, route)), percentile
            )


def test_estimates_handle_empty_input(spark, empty_dir):
    assert to_sorted_rows(profiling.approx_dataset_stats(spark, empty_dir)) == [
        ("all", 0, 0, 0)
    ]
    quantiles = to_sorted_rows(profiling.approx_activity_quantiles(spark, empty_dir))
    assert [row[2:] for row in quantiles] == [(0, None)] * 10
    assert profiling.approx_hot_keys(spark, empty_dir).isEmpty()
    assert evaluating.sample_eval_users(spark, empty_dir).isEmpty()
    verdicts_df = evaluating.live_ab_test_readout(spark, empty_dir).select(
        "n_users", "verdict"
    )
    assert to_sorted_rows(verdicts_df) == [(0, "undecided")] * 2


def test_user_sample_is_unbiased_and_deterministic(spark, large_dir):
    test_df = split_by_time(Tables(spark, large_dir).ratings())[1]
    users_by_activity = _to_pandas(test_df).user_id.value_counts().index.tolist()
    sample_df = evaluating.sample_eval_users(spark, large_dir)
    sampled_users = {user for (user,) in to_sorted_rows(sample_df)}
    midpoint = len(users_by_activity) // 2
    assert len(users_by_activity) > 10_000
    for users in (
        users_by_activity,
        users_by_activity[:midpoint],
        sorted(users_by_activity)[:midpoint],
    ):
        assert abs(
            len(sampled_users.intersection(users)) - 0.2 * len(users)
        ) <= 2 * math.sqrt(len(users))
    resampled_df = mark_sampled_users(test_df.union(test_df).repartition(3)).where(
        "is_sampled"
    )
    assert_same_rows(resampled_df.select("user_id"), sample_df)


def test_sampling_is_skipped_for_small_user_counts(spark, sample_dir):
    estimate = evaluating.sampled_ranking_metrics(spark, sample_dir).first()
    assert estimate.n_sampled == estimate.n_test_users
    exact = evaluating.ranking_metrics(spark, sample_dir).first()
    assert estimate[2:] == pytest.approx(tuple(exact))


def test_sampled_metrics_are_within_five_standard_errors(spark, large_dir):
    tables = Tables(spark, large_dir)
    relevant_df = get_relevant_pairs(split_by_time(tables.ratings())[1])
    population_metrics = _to_pandas(
        ranking_metrics_per_user(candidates(tables.model(), 10), relevant_df)
    )
    estimate = evaluating.sampled_ranking_metrics(spark, large_dir).first()
    assert estimate.n_scored < estimate.n_sampled < estimate.n_test_users / 4
    for metric in ("precision_at_10", "recall_at_10", "ndcg_at_10"):
        standard_error = population_metrics[metric].std() / math.sqrt(estimate.n_scored)
        assert (
            abs(estimate[metric] - population_metrics[metric].mean())
            <= 5 * standard_error
        )


@pytest.mark.parametrize(
    ("liked", "hours_after_request", "verdicts"),
    [
        ([1], 1, {"served": "better", "model": "worse"}),
        ([2], 1, {"served": "worse", "model": "better"}),
        ([1, 2], 1, {"served": "undecided", "model": "undecided"}),
        ([1], -1, {"served": "undecided", "model": "undecided"}),
    ],
)
def test_ab_test_readout_identifies_winning_arm(
    spark, liked, hours_after_request, verdicts
):
    # The "served" arm recommends movie 1 and the "model" arm movie 2. Half the users submit ratings.
    users = range(400)
    requested_at = datetime(2025, 1, 2, tzinfo=UTC)
    rated_at = requested_at + timedelta(hours=hours_after_request)
    requests = [(user, requested_at) for user in [*users, 0, 999]]
    readout_df = ab_test_readout(
        create_dataframe(spark, "user_id bigint, requested_at timestamp", requests),
        create_dataframe(
            spark,
            SCHEMAS["rating_events"],
            [
                (0, user, movie, 5.0, rated_at, rated_at)
                for user in users[::2]
                for movie in liked
            ],
        ),
        create_dataframe(
            spark,
            "user_id bigint, movie_id bigint, score double",
            [(u, 1, 4.0) for u in users],
        ),
        FactorModel(
            create_dataframe(
                spark, SCHEMAS["user_factors"], [(user, [1.0]) for user in users]
            ),
            create_dataframe(spark, SCHEMAS["movie_factors"], [(2, [1.0])]),
        ),
    )
    arm_a, arm_b = arms = readout_df.collect()
    assert {arm.arm: arm.verdict for arm in arms} == verdicts
    assert (arm_a.n_users + arm_b.n_users, arm_a.n_requests + arm_b.n_requests) == (
        400,
        401,
    )
    pooled_rate = (arm_a.n_converted + arm_b.n_converted) / 400
    variance = pooled_rate * (1 - pooled_rate) * (1 / arm_a.n_users + 1 / arm_b.n_users)
    assert arm_a.std_error == pytest.approx(math.sqrt(variance))
    assert arm_a.lift == pytest.approx(arm_a.conversion_rate - arm_b.conversion_rate)
