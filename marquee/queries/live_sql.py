"""DuckDB SQL for the streaming jobs' results after all available input is processed."""

from marquee.queries.shared_sql import (
    RATING_EVENTS_CTE,
    LIVE_HISTORY_CTE,
    SERVED_RECS_SQL,
    USER_PROFILES_CTE,
    top_content_matches,
    model_lists,
    with_predictions,
    top_k,
    statement,
    to_utc,
)

STREAM_INGEST_RATINGS = """
SELECT DISTINCT event_id, user_id, movie_id, if(isfinite(e.rating), e.rating, NULL) AS rating,
       rated_at,
       CASE WHEN user_id IS NULL THEN 'missing_user' WHEN movie_id IS NULL THEN 'missing_movie'
            WHEN isfinite(e.rating) THEN 'accepted' ELSE 'bad_rating' END AS verdict
FROM rating_events e"""

STREAM_USER_FEATURES = statement(
    LIVE_HISTORY_CTE,
    USER_PROFILES_CTE,
    """
SELECT user_id, n_ratings, avg(rating) AS mean_rating, n_ratings < 5 AS is_cold,
       max(rated_at) AS last_rated_at, coalesce(array_to_string(t.profile, '|'), '') AS profile
FROM history JOIN tastes t USING (user_id) GROUP BY ALL""",
)

STREAM_REFRESH_LISTS = statement(
    LIVE_HISTORY_CTE,
    USER_PROFILES_CTE,
    f"""
active AS (FROM tastes SEMI JOIN feed USING (user_id)),
modelled AS (
  SELECT user_id FROM active SEMI JOIN user_factors USING (user_id) WHERE n_ratings >= 5),
matched AS (FROM active ANTI JOIN modelled USING (user_id) WHERE len(profile) > 0),
kept AS (
  FROM ({SERVED_RECS_SQL}) ANTI JOIN modelled USING (user_id) ANTI JOIN matched USING (user_id)
  ANTI JOIN feed USING (user_id, movie_id))""",
    f"""
SELECT *, 'als' AS source FROM ({model_lists("FROM modelled")})
UNION ALL SELECT *, 'content' FROM ({top_content_matches("FROM matched")})
UNION ALL SELECT *, 'served' FROM ({top_k("FROM kept")})""",
)

STREAM_TRENDING_MOVIES = statement(
    RATING_EVENTS_CTE,
    """
tallies AS (
  SELECT to_timestamp((floor(epoch_us(rated_at) / 21600e6) - back) * 21600) AS window_start,
         movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating
  FROM feed, range(4) r(back) WHERE rated_at IS NOT NULL GROUP BY ALL)""",
    """
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, movie_id))::INT
         AS rank,
       movie_id, n_ratings, mean_rating
FROM tallies QUALIFY rank <= 10""",
)

STREAM_MODEL_ERROR = statement(
    RATING_EVENTS_CTE,
    f"""
SELECT {to_utc("received_at")}::DATE AS received_date, count(*) AS n_events,
       count(*) - count(prediction) AS n_dropped, 100 * n_dropped / n_events AS dropped_pct,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM ({with_predictions("feed")}) GROUP BY 1""",
)

STREAM_REQUEST_MONITOR = f"""
SELECT to_timestamp(epoch(date_trunc('hour', {to_utc("requested_at")}))) AS hour_start, route,
       count(*) AS n_requests,
       count(*) FILTER (route = 'recommend' AND s.user_id IS NULL
                        OR route = 'movie' AND m.movie_id IS NULL) AS n_not_found,
       avg(elapsed_ms) FILTER (isfinite(elapsed_ms)) AS mean_ms,
       max(elapsed_ms) FILTER (isfinite(elapsed_ms)) AS max_ms
FROM api_requests r LEFT JOIN (SELECT DISTINCT user_id FROM served_recs) s ON r.user_id = s.user_id
LEFT JOIN movies m ON r.movie_id = m.movie_id GROUP BY ALL"""

STREAM_RATING_CONVERSIONS = statement(
    RATING_EVENTS_CTE,
    """
SELECT event_id, request_id, e.user_id, e.movie_id, rating,
       (epoch_us(rated_at) - epoch_us(requested_at)) / 1e6 AS delay_seconds
FROM feed e SEMI JOIN served_recs USING (user_id, movie_id)
JOIN api_requests r ON r.user_id = e.user_id AND route = 'recommend'
WHERE delay_seconds BETWEEN 0 AND 86400
QUALIFY 1 = row_number() OVER (
  PARTITION BY event_id ORDER BY requested_at DESC, request_id DESC)""",
)
