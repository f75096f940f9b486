"""Query tests on tiny tables, with results computed by hand independently of the code and SQL.

Every user's factor vector is [1.0], so the model ranks movies 1 to 5 in that order for all users.
"""

from datetime import UTC, datetime, timedelta
from math import log2, nan, sqrt

import pytest

from marquee.cli import QUERIES
from marquee.operators.trials import assign_arm
from tests.awkward_data import write_table
from tests.support import to_sorted_rows

OLD = datetime(2023, 6, 1, tzinfo=UTC)
NEW = datetime(2024, 6, 1, tzinfo=UTC)
ONE_DAY = timedelta(days=1)
HEAT = ("Heat (1995)", "A")
UP = (" Up (Again) (2009)", "|B|A")
ZED = ("Zed (1999) ", "B")
MOVIE_DETAILS = ("https://img.example/w500/heat.jpg", "Cops", "1995-12-15", 8.0)
DEFAULT_MOVIE_DETAILS = ("/static/default_poster.jpg", "", "", 0.0)

INPUT_TABLES = {
    "movies": [(1, *HEAT), (2, *UP), (3, *ZED), (4, None, "A"), (6, "(500)", None)],
    "movie_factors": [(movie, [6.0 - movie]) for movie in range(1, 6)],
    "user_factors": [(1, [1.0]), (2, [1.0])],
    "ratings": [
        *[(1, 1, 4.0, OLD)] * 4,
        (1, 1, 5.0, None),
        *[(1, 4, 4.0, NEW)] * 2,
        (2, 3, 2.0, OLD),
        (2, 6, 3.5, NEW),
        (3, 9, 5.5, NEW),
        (None, 1, 3.0, NEW),
        (1, None, nan, NEW),
    ],
    "viewers": [(1,), (2,), (4, None, None, None, None, ["B", "", None]), (5,)],
    "served_recs": [(1, 1, 4.0), (1, 3, 2.0), (1, 9, 3.0), (2, 3, 0.5)],
    "movie_tags": [
        (1, 2, " Fun "),
        (2, 3, "fun"),
        (2, 3, "slow"),
        (2, 4, "FUN"),
        (3, 1, " "),
    ],
    "api_requests": [
        (1, NEW, "recommend", 1, None, "2"),
        (2, NEW, "recommend", 3),
        *[(10 + movie, NEW, "movie", None, movie) for movie in (1, 2, 9)],
    ],
    "title_searches": [
        (1, OLD, "Heat", "timeout"),
        (2, NEW, "Heat", "ok", [(8, "/later.jpg", "Later", "2000-01-01", 1.0)]),
        (
            3,
            OLD,
            "Heat",
            "ok",
            [(7, "/heat.jpg", *MOVIE_DETAILS[1:]), (9, None, None, None, None)],
        ),
        (4, OLD, "up", "ok", [(5, "/up.jpg", "Wrong case", "", 5.0)]),
    ],
    "trial_answers": [
        *[(user, NEW, "t", "control", user, 1, 1) for user in (1, 2, 2, 5, None)],
        *[(user, NEW, "t", "Candidate", user, 1, 2) for user in (3, 4, 5)],
        (6, NEW, "t", "control", 6),
        (7, NEW, "t", "", 7, 1, 1),
    ],
    "trial_ratings": [
        (1, 1, 1, 5.0, NEW - ONE_DAY),
        (2, 1, 1, 5.0, NEW + 5 * ONE_DAY),
        (3, 2, 1, 3.0, NEW + ONE_DAY),
        (4, 2, 2, 5.0, NEW + ONE_DAY),
        *[(user, user, 2, 3.5, NEW + ONE_DAY) for user in (3, 3, 4, 5)],
    ],
}


def _build_expected_sweep_row(
    variant: str, hit_rank: int, coverage: float, diversity: float
) -> tuple:
    """Build an expected sweep row. Each user has one hit; user 2's is fourth in content recs [2, 1, 4, 6]."""
    return (
        variant,
        2,
        0.1,
        1.0,
        (1 / log2(hit_rank + 1) + 1 / log2(5)) / 2,
        coverage,
        diversity,
    )


EXPECTED_ROWS = {
    "activity_tiers": [("cold (<5)", 2, 66.67), ("warm (5-19)", 1, 33.33)],
    "rating_distributions": [
        ("per_movie", 5, 2.0, sqrt(12 / 4), 1.0, 5.0),
        ("per_user", 3, 10 / 3, sqrt(31 / 3), 1.0, 7.0),
        ("rating", 10, 4.0, sqrt(7.5 / 9), 2.0, 5.5),
    ],
    "audit_ratings": [
        ("all_rows", 12),
        ("bad_rating", 1),
        ("exact_repeat", 4),
        ("missing_movie", 1),
        ("missing_time", 1),
        ("missing_user", 1),
        ("off_scale", 1),
        ("repeated_pair", 5),
        ("unknown_movie", 1),
        ("unknown_user", 1),
        ("usable", 10),
    ],
    "pooled_precision_recall": [(3, 4, 2, 2 / 30, 2 / 4)],
    "normalize_list_scores": [(1, 1, 1.0), (1, 3, 0.0), (1, 9, 0.5), (2, 3, 0.0)],
    "catalog_title_features": [
        (1, "Heat", "Heat", 1995, "A"),
        (2, "Up", "Up (Again)", 2009, "B"),
        (3, "Zed", "Zed (1999) ", None, "B"),
        (4, None, None, None, "A"),
        (6, "", "(500)", None, None),
    ],
    "answer_movie_requests": [
        (11, 1, 200, *HEAT, *MOVIE_DETAILS),
        (12, 2, 200, *UP, *DEFAULT_MOVIE_DETAILS),
        (19, 9, 404, *[None] * 6),
    ],
    "answer_recommend_requests": [
        (1, 1, 200, 1, 1, *HEAT, *MOVIE_DETAILS),
        (1, 1, 200, 2, 9, "Unknown", "Unknown", *DEFAULT_MOVIE_DETAILS),
        (2, 3, 404, 0, *[None] * 7),
    ],
    "history_vs_recs": [
        (1, "history", 1, 1, 5.0, *HEAT),
        (1, "history", 2, 4, 4.0, None, "A"),
        (1, "recommended", 1, 1, 4.0, *HEAT),
        (1, "recommended", 2, 9, 3.0, "Unknown", "Unknown"),
        (1, "recommended", 3, 3, 2.0, *ZED),
        (3, "history", 1, 9, 5.5, "Unknown", "Unknown"),
    ],
    "recommend_by_tags": [(1, 1, 3, 0.5), (2, 1, 2, 0.5)],
    "recommend_with_fallbacks": [
        (user, rank, movie, score, source)
        for user, source, movie_scores in [
            (1, "served", {3: 2.0}),
            (2, "content", {2: 0.5, 1: 0.0, 4: 0.0}),
            (4, "questionnaire", {3: 1.0, 2: 0.5, 1: 0.0, 4: 0.0, 6: 0.0}),
            (5, "popular", {1: 4.2, 4: 4.0, 6: 3.5, 3: 2.0}),
        ]
        for rank, (movie, score) in enumerate(movie_scores.items(), 1)
    ],
    "compare_cold_start_methods": [
        ("als", 1, 1, 0, 0.0, 0.0),
        ("content", 1, 1, 1, 0.1, 1.0),
        ("popular", 1, 0, 0, 0.0, 0.0),
    ],
    # User 1's hybrid scores are (1 + alpha) / 2 for movie 2, alpha / 2 for 3 and 1 - alpha for 4.
    "sweep_alpha": [
        _build_expected_sweep_row("default", 3, 120.0, 6 / 9),
        *[
            _build_expected_sweep_row(f"hybrid_{alpha}", 2, 100.0, 6 / 9)
            for alpha in (0.4, 0.5, 0.6)
        ],
        *[
            _build_expected_sweep_row(f"hybrid_{alpha}", 3, 100.0, 6 / 9)
            for alpha in (0.7, 0.8, 0.9)
        ],
    ],
    # Two of five users convert, so the pooled standard error is sqrt(0.4 * 0.6 * (1/2 + 1/3)).
    "trial_readout": [
        ("t", "candidate", 2, 1, 2, 1.0, 1.0, sqrt(0.2), sqrt(5), "better"),
        ("t", "control", 3, 1, 0, 0.0, -1.0, sqrt(0.2), -sqrt(5), "worse"),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in INPUT_TABLES.items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_matches_hand_computed_rows(spark, worked_dir, name):
    assert to_sorted_rows(QUERIES[name](spark, worked_dir)) == list(
        map(pytest.approx, EXPECTED_ROWS[name])
    )


def test_increasing_rollout_percentage_never_reassigns_users_to_control(spark):
    users_df = spark.range(-500, 500).selectExpr("id * 9999999999999937 AS user_id")
    assignments = to_sorted_rows(
        users_df.select(
            [assign_arm(7, rollout_pct) for rollout_pct in (0, 20, 50, 100)]
        )
    )
    assert all(list(row) == sorted(row, reverse=True) for row in assignments)
    candidate_counts = [column.count("candidate") for column in zip(*assignments)]
    assert candidate_counts == [
        0,
        pytest.approx(200, abs=50),
        pytest.approx(500, abs=50),
        1000,
    ]
