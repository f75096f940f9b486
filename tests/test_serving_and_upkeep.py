"""Tests for serving lookups and the idempotency of maintenance jobs."""

import pytest
from pyspark.sql.functions import lit

from marquee.operators.answers import build_catalog_only_responses, build_list_responses
from marquee.plans import upkeep
from marquee.queries import loading, loading_sql, recommending_sql
from marquee.sources.tables import SCHEMAS, Tables
from tests.support import assert_same_rows, create_dataframe, to_sorted_rows, run_sql

RECOMMENDATIONS_BY_USER = {
    1: [11, 12, 13, 14, 15],
    2: [91, 92, 16, 93, 94],
    3: list(range(100, 160)),
}
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, limit_arg string"


@pytest.fixture
def entries(spark):
    rows = [
        (user, movie, 5.0 - i)
        for user, movie_ids in RECOMMENDATIONS_BY_USER.items()
        for i, movie in enumerate(movie_ids)
    ]
    return create_dataframe(
        spark, "user_id bigint, movie_id bigint, score double", rows
    )


@pytest.fixture
def movies(spark):
    return create_dataframe(
        spark, SCHEMAS["movies"], [(n, f"Film {n}", "Drama") for n in range(11, 17)]
    )


@pytest.mark.parametrize(
    ("user", "limit", "status", "length"),
    [
        (1, None, 200, 5),
        (1, "3", 200, 3),
        (1, "0", 200, 1),
        (1, "100", 200, 5),
        (2, None, 200, 5),
        (3, "abc", 200, 10),
        (3, "100", 200, 50),
        (99999, None, 404, 0),
        (None, "5", 404, 0),
    ],
)
def test_list_response_is_truncated_to_request_limit(
    spark, entries, user, limit, status, length
):
    response = build_list_responses(
        create_dataframe(spark, REQUESTS_SCHEMA, [(1, user, limit)]), entries
    ).first()
    assert (response.status, response.movie_ids) == (
        status,
        RECOMMENDATIONS_BY_USER.get(user, [])[:length],
    )


def test_catalog_only_responses_filter_unknown_movies_before_limit(
    spark, entries, movies
):
    requests_df = create_dataframe(spark, REQUESTS_SCHEMA, [(1, 2, "1"), (2, 3, None)])
    responses_df = build_catalog_only_responses(requests_df, entries, movies)
    assert to_sorted_rows(responses_df.select("status", "movie_ids")) == [
        (200, [16]),
        (404, []),
    ]


def test_upsert_ratings_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    for batch_filter in ("event_id >= 5000", "event_id < 5000", "true"):
        events_df = tables.events().filter(batch_filter)
        merged_df = upkeep.upsert_ratings(tables.ratings(), events_df, str(tmp_path))
    assert_same_rows(merged_df, run_sql(loading_sql.UPSERT_RATINGS, awkward_dir))


def test_upsert_catalog_is_idempotent(spark, awkward_dir, tmp_path):
    inputs = Tables(spark, awkward_dir).movies(), loading.load_delivered_movies(
        spark, awkward_dir
    )
    first_df, second_df = (
        upkeep.upsert_catalog(*inputs, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df.withColumn("change_kind", lit("unchanged")))


def test_override_cold_users_is_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    for _ in range(2):
        inputs = tables.served(), tables.ratings(), tables.movies()
        recs_df = upkeep.override_cold_users(*inputs, str(tmp_path))
    assert_same_rows(
        recs_df, run_sql(recommending_sql.OVERRIDE_COLD_USERS, awkward_dir)
    )


def test_details_cache_keeps_first_successful_match_per_title(spark, tmp_path):
    def update_cache(*searches) -> list[tuple]:
        searches_df = create_dataframe(
            spark, SCHEMAS["title_searches"], [(1, None, *row) for row in searches]
        )
        matches_df = upkeep.update_details_cache(searches_df, str(tmp_path))
        return to_sorted_rows(matches_df.select("search_title", "match.external_id"))

    first_results = [{"external_id": 1}]
    second_results = [{"external_id": 2}]
    assert update_cache(
        ("A", "ok", first_results), ("B", "timeout", None), ("C", "ok", [])
    ) == [("A", 1)]
    assert update_cache(("A", "ok", second_results), ("B", "ok", second_results)) == [
        ("A", 1),
        ("B", 2),
    ]
