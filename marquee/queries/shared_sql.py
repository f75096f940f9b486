"""Shared CTEs and SQL fragments for the DuckDB reference queries.

The reference queries are deliberately naive. They score every pair and keep no state, so they
share no logic with the Spark plans they are compared against.
"""


def statement(*parts: str) -> str:
    """Build a query from one or more CTEs followed by a final SELECT."""
    return "WITH" + ",".join(parts[:-1]) + "\n" + parts[-1]


IS_VALID_RATING = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"

VALID_RATINGS_CTE = f"""
usable AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"""

RATING_EVENTS_CTE = f"""
feed AS (SELECT DISTINCT * FROM rating_events WHERE {IS_VALID_RATING})"""

# Recommendations are built from the `history` CTE, which has three variants: all ratings, ratings
# before the test period, or all ratings plus the rating events.
FULL_HISTORY_CTE = f"""{VALID_RATINGS_CTE},
history AS (SELECT * FROM usable)"""

SPLIT_HISTORY_CTE = f"""{VALID_RATINGS_CTE},
history AS (
  SELECT * FROM usable WHERE rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
test AS (SELECT * FROM usable WHERE rated_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'),
relevant AS (SELECT DISTINCT user_id, movie_id FROM test WHERE rating >= 3.5)"""

LIVE_HISTORY_CTE = f"""{VALID_RATINGS_CTE},{RATING_EVENTS_CTE},
history AS (
  SELECT user_id, movie_id, rating, rated_at FROM usable
  UNION ALL SELECT user_id, movie_id, rating, rated_at FROM feed)"""

GENRE_SETS_CTE = """
genre_sets AS (
  SELECT movie_id,
         list_distinct([g FOR g IN string_split(coalesce(genres, ''), '|') IF g <> '']) AS tokens
  FROM movies)"""

USER_PROFILES_CTE = f"""{GENRE_SETS_CTE},
tastes AS (
  SELECT user_id, count(*) AS n_ratings,
         list_sort(list_distinct(flatten(list(coalesce(tokens, []))))) AS profile
  FROM history LEFT JOIN genre_sets USING (movie_id) GROUP BY user_id)"""

LIKED_GENRES_CTE = """
picks AS (
  SELECT user_id, list_distinct([g FOR g IN coalesce(liked_genres, []) IF g <> '']) AS profile
  FROM viewers)"""

SERVED_RECS_SQL = "SELECT user_id, movie_id, pred_rating AS score FROM served_recs"
REQUESTING_USERS_SQL = "SELECT user_id FROM api_requests WHERE route = 'recommend'"
PREDICTION_EXPR = "list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[])"
ALL_PREDICTIONS_SQL = f"""
    SELECT user_id, movie_id, {PREDICTION_EXPR} AS score FROM user_factors u, movie_factors m"""


def to_utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def jaccard(left: str, right: str) -> str:
    intersection_size = f"len(list_intersect({left}, {right}))"
    return f"({intersection_size} / greatest(len({left}) + len({right}) - {intersection_size}, 1))"


def top_k(
    scores_sql: str, length: int | None = None, partition_by: str = "user_id"
) -> str:
    """Rank rows by descending score, then movie_id, keeping the top `length` per group if set."""
    return f"""
  SELECT {partition_by}, (row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, movie_id))::INT AS rank,
         * EXCLUDE ({partition_by})
  FROM ({scores_sql}) {f"QUALIFY rank <= {length}" if length else ""}"""


def filter_unseen(scores_sql: str) -> str:
    return f"""
  SELECT user_id, movie_id, score FROM ({scores_sql}) ANTI JOIN history USING (user_id, movie_id)"""


def top_predictions(
    length: int, users_sql: str = "SELECT user_id FROM user_factors"
) -> str:
    return top_k(f"{ALL_PREDICTIONS_SQL} WHERE user_id IN ({users_sql})", length)


def model_lists(users_sql: str = "SELECT user_id FROM user_factors") -> str:
    return top_k(filter_unseen(top_predictions(30, users_sql)), 10)


def top_content_matches(profiles_sql: str, catalog: str = "genre_sets") -> str:
    scores_sql = f"""
    SELECT user_id, movie_id, {jaccard("profile", "tokens")} AS score
    FROM ({profiles_sql}), {catalog}"""
    return top_k(filter_unseen(scores_sql), 10)


CONTENT_LISTS_CTE = f"""
content_lists AS ({top_content_matches("FROM tastes WHERE n_ratings < 5 AND len(profile) > 0")})"""

ALS_LISTS_CTE = f"""
als_lists AS (FROM ({model_lists()}) ANTI JOIN content_lists USING (user_id))"""

HYBRID_POOLS_CTE = f"""
raw_pools AS (
  SELECT user_id, movie_id, score AS p, {jaccard("profile", "tokens")} AS c
  FROM ({filter_unseen(top_predictions(50))}) JOIN genre_sets USING (movie_id) JOIN tastes USING (user_id)
  WHERE n_ratings >= 5 AND len(profile) > 0),
pools AS (
  SELECT user_id, movie_id,
         (p - min(p) OVER w) / (max(p) OVER w - min(p) OVER w + 1e-9) AS prediction,
         (c - min(c) OVER w) / (max(c) OVER w - min(c) OVER w + 1e-9) AS content
  FROM raw_pools WINDOW w AS (PARTITION BY user_id))"""


def hybrid_lists(alpha: float) -> str:
    score_expr = f"{alpha}::DOUBLE * prediction + (1 - {alpha})::DOUBLE * content"
    return top_k(f"SELECT user_id, movie_id, {score_expr} AS score FROM pools", 10)


def with_predictions(relation: str) -> str:
    """Add a prediction column, which is null if the user or movie has no factor vector."""
    return f"""
  SELECT r.*, {PREDICTION_EXPR} AS prediction
  FROM {relation} r LEFT JOIN user_factors u USING (user_id)
  LEFT JOIN movie_factors m USING (movie_id)"""


def tier(n_ratings: str) -> str:
    return f"""
  CASE WHEN {n_ratings} = 0 THEN 'new (0)' WHEN {n_ratings} < 5 THEN 'cold (<5)'
       WHEN {n_ratings} < 20 THEN 'warm (5-19)' WHEN {n_ratings} < 50 THEN 'hot (20-49)'
       ELSE 'very hot (50+)' END"""
