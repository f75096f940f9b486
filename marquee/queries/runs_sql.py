"""DuckDB SQL for republishing recommendations from the saved model."""

from marquee.queries.shared_sql import (
    ALS_LISTS_CTE,
    CONTENT_LISTS_CTE,
    HYBRID_POOLS_CTE,
    SERVED_RECS_SQL,
    USER_PROFILES_CTE,
    FULL_HISTORY_CTE,
    hybrid_lists,
    top_k,
    statement,
)

REPUBLISH_FROM_SAVED_MODEL = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    ALS_LISTS_CTE,
    "SELECT *, 'als' AS source FROM als_lists UNION ALL SELECT *, 'content' FROM content_lists",
)

REPUBLISH_HYBRID_FROM_SAVED_MODEL = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    HYBRID_POOLS_CTE,
    f"""
SELECT *, 'hybrid' AS source FROM ({hybrid_lists(0.7)})
UNION ALL SELECT *, 'content' FROM content_lists""",
)

PUBLISH_AB_TEST_LISTS = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    ALS_LISTS_CTE,
    f"""
both_lists AS (
  SELECT *, 'control' AS arm FROM ({top_k(SERVED_RECS_SQL, 10)})
  UNION ALL SELECT *, 'candidate' FROM als_lists
  UNION ALL SELECT *, 'candidate' FROM content_lists),
entrants AS (
  SELECT user_id,
         ((user_id::HUGEINT * 1000003 + 42) * 48271 % 2147483647 + 2147483647) % 2147483647 AS h
  FROM both_lists GROUP BY user_id HAVING count(DISTINCT arm) = 2)""",
    """
SELECT user_id, arm, rank, movie_id, score FROM both_lists JOIN entrants USING (user_id)
WHERE (arm = 'candidate') = (h * h % 2147483647 % 100 < 50)""",
)
