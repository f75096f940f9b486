"""DuckDB SQL for the exact profiling queries over the rating history."""

from marquee.queries.shared_sql import VALID_RATINGS_CTE, statement, tier, to_utc

_USER_COUNTS_CTE = f"""{VALID_RATINGS_CTE},
per_user AS (SELECT user_id, count(*) AS n_ratings FROM usable GROUP BY user_id)"""

DATASET_STATS = statement(
    VALID_RATINGS_CTE,
    """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, 100 * (1 - n_ratings / nullif(n_users * n_movies, 0)) AS sparsity_pct
FROM usable""",
)

USER_SEGMENTS = statement(
    _USER_COUNTS_CTE, "SELECT *, n_ratings < 5 AS is_cold FROM per_user"
)

COLD_START_SHARE = statement(
    _USER_COUNTS_CTE,
    """
SELECT count(*) FILTER (n_ratings < 5) AS n_cold, count(*) AS n_users,
       100 * n_cold / greatest(n_users, 1) AS cold_pct
FROM per_user""",
)

RATING_DISTRIBUTIONS = statement(
    _USER_COUNTS_CTE,
    """
observed AS (
  SELECT 'rating' AS subject, rating AS x FROM usable
  UNION ALL SELECT 'per_user', n_ratings FROM per_user
  UNION ALL SELECT 'per_movie', count(*) FROM usable GROUP BY movie_id)""",
    """
SELECT subject, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
       min(x) AS min_value, max(x) AS max_value
FROM (VALUES ('rating'), ('per_user'), ('per_movie')) s(subject)
LEFT JOIN observed USING (subject) GROUP BY subject""",
)

ACTIVITY_TIERS = statement(
    _USER_COUNTS_CTE,
    f"""
tiers AS (
  SELECT {tier("n_ratings")} AS tier, count(*) AS n_users, sum(count(*)) OVER () AS everyone
  FROM per_user GROUP BY 1)""",
    "SELECT tier, n_users, (20000 * n_users + everyone) // (2 * everyone) / 100 AS pct FROM tiers",
)

MOVIE_SKEW_REPORT = statement(
    VALID_RATINGS_CTE,
    """
counts AS (
  SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
  FROM usable GROUP BY movie_id)""",
    """
SELECT movie_id, title, (row_number() OVER w)::INT AS rank, n_ratings, n_users,
       100 * n_ratings / sum(n_ratings) OVER () AS share_pct,
       100 * sum(n_ratings) OVER w / sum(n_ratings) OVER () AS cumulative_pct
FROM counts LEFT JOIN movies USING (movie_id) WINDOW w AS (ORDER BY n_ratings DESC, movie_id)""",
)

MONTHLY_RATING_DRIFT = statement(
    VALID_RATINGS_CTE,
    f"""
dated AS (
  SELECT *, date_trunc('month', {to_utc("rated_at")})::DATE AS month_start,
         rated_at = min(rated_at) OVER (PARTITION BY user_id) AS is_first
  FROM usable WHERE rated_at IS NOT NULL)""",
    """
SELECT month_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (is_first) AS n_new_users, avg(rating) AS mean_rating,
       100 * sum(count(*)) OVER (ORDER BY month_start) / sum(count(*)) OVER () AS cumulative_pct
FROM dated GROUP BY month_start""",
)

AUDIT_RATINGS = statement(
    VALID_RATINGS_CTE,
    """
SELECT 'all_rows' AS check_name, count(*) AS n_rows FROM ratings
UNION ALL SELECT 'missing_user', count(*) FROM ratings WHERE user_id IS NULL
UNION ALL SELECT 'missing_movie', count(*) FROM ratings WHERE movie_id IS NULL
UNION ALL SELECT 'bad_rating', count(*) FROM ratings WHERE rating IS NULL OR NOT isfinite(rating)
UNION ALL SELECT 'usable', count(*) FROM usable
UNION ALL SELECT 'off_scale', count(*) FROM usable WHERE rating < 0.5 OR rating > 5
UNION ALL SELECT 'missing_time', count(*) FROM usable WHERE rated_at IS NULL
UNION ALL SELECT 'unknown_user', count(*) FROM usable ANTI JOIN viewers USING (user_id)
UNION ALL SELECT 'unknown_movie', count(*) FROM usable ANTI JOIN movies USING (movie_id)
UNION ALL SELECT 'exact_repeat',
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usable)) FROM usable
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, movie_id)) FROM usable""",
)
