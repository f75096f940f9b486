"""Operations on recommendation lists stored as one row per entry: (user_id, movie_id, score).

Entries are always ordered by score descending, then by movie_id ascending.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, collect_list, desc, lit, sort_array, struct

from marquee.operators.joins import lookup
from marquee.operators.ranking import rank_within_groups, top_n
from marquee.settings import LIST_LENGTH

ENTRY_COLUMNS = ["user_id", "rank", "movie_id", "score"]
LIST_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double, source string"

# Added to the score range to avoid division by zero, so a list of equal scores scales to zero.
_RANGE_EPSILON = 1e-9


def entry_sort_order() -> list[Column]:
    return [desc("score"), asc("movie_id")]


def top_entries_per_user(entries: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return each user's top `length` entries with their rank."""
    return top_n(entries, ["user_id"], entry_sort_order(), length).select(ENTRY_COLUMNS)


def rank_entries(entries: DataFrame) -> DataFrame:
    """Rank all entries within each user's list."""
    return rank_within_groups(
        entries.drop("rank"), ["user_id"], entry_sort_order()
    ).select(ENTRY_COLUMNS)


def exclude_seen(entries: DataFrame, history: DataFrame) -> DataFrame:
    """Drop entries whose movie is already in the user's history."""
    # Deduplicate first to shrink the shuffle that the join requires anyway.
    seen = history.select("user_id", "movie_id").distinct()
    return entries.join(seen, ["user_id", "movie_id"], "left_anti")


def union_with_source(**lists: DataFrame) -> DataFrame:
    """Union ranked lists, setting `source` to each list's keyword argument name."""
    labelled = [
        entries.select(*ENTRY_COLUMNS, lit(source).alias("source"))
        for source, entries in lists.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def ordered_movie_ids() -> Column:
    """Return an aggregate expression that collects movie IDs in descending score order."""
    entries = collect_list(struct((-col("score")).alias("place"), "movie_id"))
    return sort_array(entries)["movie_id"]


def min_max_scaled(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale a value to the range [0, 1)."""
    return (value - min_value) / (max_value - min_value + _RANGE_EPSILON)


def scale_scores(entries: DataFrame) -> DataFrame:
    """Add `scaled_score`, the score min-max scaled per user. Supports lists of any length."""
    score_ranges = entries.groupBy("user_id").agg(
        F.min("score").alias("lowest"), F.max("score").alias("highest")
    )
    scaled_score = min_max_scaled(col("score"), col("lowest"), col("highest"))
    return lookup(entries, score_ranges, "user_id").select(
        *entries.columns, scaled_score.alias("scaled_score")
    )
