"""Tests for recommenders and evaluation metrics on a dataset small enough to verify by hand."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RankingEvaluator, RegressionEvaluator
from pyspark.sql.functions import col

from marquee.model import FactorModel
from marquee.operators import accuracy, search
from marquee.operators.collaborative import (
    candidates,
    predict,
    recommend_als,
    generate_unseen_candidates,
)
from marquee.operators.content import recommend_content
from marquee.operators.lists import top_entries_per_user, ordered_movie_ids
from marquee.operators.popularity import recommend_popular
from marquee.settings import AlsSettings, ListSettings
from marquee.sources.tables import SCHEMAS, Tables
from tests.awkward_data import write_table
from tests.support import create_dataframe, group_movies_by_user, to_sorted_rows

MOVIE_GENRES = {
    1: "Action|Space|Suspense",
    2: "Action|Adventure|Space",
    3: "Action|Space|History",
    4: "Action|Adventure|Space|Fable",
    5: "Drama",
    6: "Comedy|Drama",
    7: None,
    8: "Drama",
}
# Users 1 and 3 are cold-start, and user 3 has no genre profile. User 2 just meets the warm threshold.
USER_RATINGS = {
    1: {1: 5.0, 2: 1.0},
    2: {1: 4.0, 2: 3.5, 3: 3.0, 5: 5.0, 7: 2.0},
    3: {7: 4.0},
}
PREDICTED_RATINGS = {
    1: {5: 4.5, 6: 4.0},
    2: {1: 5.0, 8: 4.0, 4: 3.75, 6: 3.0},
    3: {1: 3.0, 2: 2.0},
}


@pytest.fixture
def movies(spark):
    return create_dataframe(
        spark,
        SCHEMAS["movies"],
        [(movie, "Title", genres) for movie, genres in MOVIE_GENRES.items()],
    )


@pytest.fixture
def ratings(spark):
    rows = [
        (user, *movie_rating, None)
        for user, by_movie in USER_RATINGS.items()
        for movie_rating in by_movie.items()
    ]
    return create_dataframe(spark, SCHEMAS["ratings"], rows)


@pytest.fixture
def model(spark):
    """Build a model with one-hot user factors, so predictions exactly match PREDICTED_RATINGS."""
    user_factors = [
        (user, [float(user == other) for other in PREDICTED_RATINGS])
        for user in PREDICTED_RATINGS
    ]
    movie_factors = [
        (movie, [scores.get(movie, 0.0) for scores in PREDICTED_RATINGS.values()])
        for movie in MOVIE_GENRES
    ]
    return FactorModel(
        create_dataframe(spark, SCHEMAS["user_factors"], user_factors),
        create_dataframe(spark, SCHEMAS["movie_factors"], movie_factors),
    )


def test_recommend_content_ranks_by_jaccard_and_pads_with_zero_scores(ratings, movies):
    recs_df = recommend_content(ratings, movies, ListSettings(3))
    assert to_sorted_rows(recs_df) == [(1, 1, 4, 0.6), (1, 2, 3, 0.4), (1, 3, 5, 0.0)]


def test_recommend_content_is_empty_without_cold_start_users(ratings, movies):
    assert recommend_content(ratings, movies, ListSettings(cold_threshold=1)).isEmpty()


def test_small_candidate_pool_underfills_list_and_unbounded_pool_fills_it(
    model, ratings
):
    assert group_movies_by_user(
        recommend_als(model, ratings, ListSettings(2, overfetch=1))
    )[2] == [8]
    assert group_movies_by_user(
        generate_unseen_candidates(model, ratings, 2, pool=None)
    )[2] == [8, 4]


def test_high_rank_factors_are_scored_without_truncation(spark, ratings):
    high_rank_model = FactorModel(
        create_dataframe(spark, SCHEMAS["user_factors"], [(3, [0.5] * 700)]),
        create_dataframe(spark, SCHEMAS["movie_factors"], [(7, list(range(700)))]),
    )
    assert predict(high_rank_model, ratings).first().prediction == 699 * 700 / 4
    assert candidates(high_rank_model, 1).first().score == 699 * 700 / 4


def test_recommend_popular_excludes_movies_below_min_count(spark, ratings):
    users_df = create_dataframe(spark, "user_id bigint", [(1,), (9,)])
    assert group_movies_by_user(recommend_popular(users_df, ratings, 2)) == {9: [5, 1]}
    assert group_movies_by_user(
        recommend_popular(users_df, ratings, 2, min_count=2)
    ) == {9: [1, 7]}


@pytest.mark.parametrize(
    ("settings", "values"),
    [
        (ListSettings, {"alpha": -0.1}),
        (ListSettings, {"alpha": 1.1}),
        (ListSettings, {"alpha": float("nan")}),
        (ListSettings, {"length": 0}),
        (ListSettings, {"overfetch": 0}),
        (AlsSettings, {"rank": 0}),
        (AlsSettings, {"reg_param": -1}),
    ],
)
def test_settings_out_of_range_are_rejected(settings, values):
    with pytest.raises(ValueError):
        settings(**values)


def test_ranking_metrics_match_hand_computed_values(spark):
    recommended = {1: [1, 2, 3], 2: [5], 3: [1, 2, 3], 4: [1]}
    relevant = {1: [1, 3, 8, 9], 2: [5, 6], 3: [7]}
    rec_rows = [
        (user, *entry)
        for user, movie_ids in recommended.items()
        for entry in enumerate(movie_ids, 1)
    ]
    relevant_pairs = [
        (user, movie) for user, movie_ids in relevant.items() for movie in movie_ids
    ]
    metrics_df = accuracy.ranking_metrics(
        create_dataframe(spark, "user_id bigint, rank int, movie_id bigint", rec_rows),
        create_dataframe(
            spark, "user_id bigint, movie_id bigint", [*relevant_pairs, (5, 1)]
        ),
        k=3,
    )
    assert tuple(metrics_df.first()) == pytest.approx(
        (3, 1 / 3, 1 / 3, 0.439022), abs=1e-6
    )


def test_metrics_match_mllib_evaluators(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    recs_df = top_entries_per_user(tables.served())
    relevant_df = accuracy.get_relevant_pairs(tables.ratings())
    evaluator_input_df = (
        recs_df.groupBy("user_id")
        .agg(ordered_movie_ids().cast("array<double>").alias("prediction"))
        .join(accuracy.collect_relevant_movies(relevant_df), "user_id")
        .withColumn("label", col("movie_ids").cast("array<double>"))
    )
    actual = accuracy.ranking_metrics(recs_df, relevant_df).first()
    for metric in ("precision", "recall", "ndcg"):
        expected = RankingEvaluator(metricName=f"{metric}AtK", k=10).evaluate(
            evaluator_input_df
        )
        assert actual[f"{metric}_at_10"] == pytest.approx(expected)

    inputs = tables.model(), tables.ratings()
    expected_rmse = RegressionEvaluator(labelCol="rating").evaluate(predict(*inputs))
    assert accuracy.evaluate_rating_error(*inputs).first().rmse == pytest.approx(
        expected_rmse
    )
