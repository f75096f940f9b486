"""Tests comparing skew-resistant joins and rankings with their standard Spark equivalents."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from marquee.operators.joins import as_of_join, lookup, upsert_by_key
from marquee.operators.ranking import top_n
from tests.support import create_dataframe, get_physical_plan, to_sorted_rows


@pytest.fixture
def skewed(spark):
    """Create 6,000 rows, of which a third are duplicates of one row and a sixth have a null key."""
    is_duplicate = col("id") % 3 == 0
    key = when(is_duplicate, 0).when(col("id") % 6 != 1, col("id") % 500)
    value = when(is_duplicate, 0).otherwise(col("id"))
    return spark.range(0, 6000, 1, 40).select(key.alias("key"), value.alias("value"))


@pytest.fixture
def labels(spark):
    return create_dataframe(
        spark, "key int, label string", [(key, str(key)) for key in [0, *range(400)]]
    )


def test_lookup_broadcasts_only_small_tables(spark, skewed):
    small_df, large_df = (spark.range(size).toDF("key") for size in (1000, 10**9))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(skewed, small_df, "key", "left")
    )
    assert "Broadcast" not in get_physical_plan(lookup(skewed, large_df, "key", "left"))


def test_upsert_by_key_replaces_all_rows_for_matching_keys(spark):
    base_df = create_dataframe(spark, "key int, value int", [(1, 1), (1, 2), (2, 3)])
    updates_df = create_dataframe(spark, "key int, value int", [(1, 9), (3, 8)])
    assert to_sorted_rows(upsert_by_key(base_df, updates_df, "key")) == [
        (1, 9),
        (2, 3),
        (3, 8),
    ]


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n(skewed, ["key"], ["value"], 3)
    )


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(1)
    tolerance = timedelta(seconds=100)

    def generate_rows(count: int) -> list[tuple]:
        start = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
        timestamps = [
            start + timedelta(seconds=seconds) for seconds in range(0, 3600, 10)
        ]
        return [
            (rng.choice([1, 1, 2, 3, None]), rng.choice(timestamps), n)
            for n in range(count)
        ]

    left_rows = generate_rows(400)
    right_rows = generate_rows(200)
    expected = []
    for key, left_ts, left_id in left_rows:
        key_matches = [
            (ts, n)
            for right_key, ts, n in right_rows
            if key is not None and right_key == key
        ]
        candidates = [
            (ts, n) for ts, n in key_matches if left_ts - tolerance <= ts <= left_ts
        ]
        expected += [(left_id, max(candidates)[1])] if candidates else []
    joined_df = as_of_join(
        create_dataframe(
            spark, "key int, asked timestamp, ask int", [*left_rows, (1, None, -1)]
        ),
        create_dataframe(
            spark, "key int, offered timestamp, offer int", [*right_rows, (1, None, -1)]
        ),
        "key",
        "asked",
        "offered",
        tolerance,
    )
    assert to_sorted_rows(joined_df.select("ask", "offer")) == expected
