"""DuckDB SQL for the model and recommendation evaluation queries."""

from marquee.queries.shared_sql import (
    ALS_LISTS_CTE,
    REQUESTING_USERS_SQL,
    CONTENT_LISTS_CTE,
    GENRE_SETS_CTE,
    HYBRID_POOLS_CTE,
    SERVED_RECS_SQL,
    SPLIT_HISTORY_CTE,
    USER_PROFILES_CTE,
    VALID_RATINGS_CTE,
    top_predictions,
    hybrid_lists,
    jaccard,
    model_lists,
    with_predictions,
    top_k,
    statement,
    tier,
    filter_unseen,
)

# The next two CTEs both require a `lists` CTE with a `variant` column.
_PER_USER_METRICS_CTE = """
per_user AS (
  SELECT variant, user_id, n_relevant::INT AS n_relevant, count(hit)::INT AS n_hits,
         n_hits / 10 AS precision_at_10, n_hits / n_relevant AS recall_at_10,
         coalesce(sum(hit / log2(rank + 1)), 0)
           / list_sum([1 / log2(i + 1) FOR i IN range(1, least(n_relevant, 10) + 1)]) AS ndcg_at_10
  FROM lists LEFT JOIN (SELECT *, 1 AS hit FROM relevant) USING (user_id, movie_id)
  JOIN (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY 1) USING (user_id)
  GROUP BY variant, user_id, n_relevant)"""

_MOVIE_PAIRS_CTE = f"""
listed_sets AS (FROM lists JOIN genre_sets USING (movie_id)),
pairs AS (
  SELECT variant, 1 - {jaccard("a.tokens", "b.tokens")} AS distance
  FROM listed_sets a JOIN listed_sets b USING (variant, user_id) WHERE a.movie_id < b.movie_id)"""

_MEAN_METRIC_COLUMNS = """count(user_id) AS n_users, avg(precision_at_10) AS precision_at_10,
       avg(recall_at_10) AS recall_at_10, avg(ndcg_at_10) AS ndcg_at_10"""

_ALPHAS = (0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
_HYBRID_VARIANTS = " UNION ALL ".join(
    f"SELECT 'hybrid_{alpha}', * FROM ({hybrid_lists(alpha)})" for alpha in _ALPHAS
)

RATING_ERROR = statement(
    SPLIT_HISTORY_CTE,
    f"""
SELECT count(*) AS n_test, count(*) - count(prediction) AS n_dropped,
       100 * n_dropped / nullif(n_test, 0) AS dropped_pct,
       sqrt(avg((rating - prediction) ** 2)) AS rmse
FROM ({with_predictions("test")})""",
)

ERROR_BY_ACTIVITY_TIER = statement(
    SPLIT_HISTORY_CTE,
    f"""
SELECT {tier("coalesce(n, 0)")} AS tier, count(DISTINCT user_id) AS n_users, count(*) AS n_test,
       count(*) - count(prediction) AS n_dropped, sqrt(avg((prediction - rating) ** 2)) AS rmse,
       avg(prediction - rating) AS mean_error
FROM ({with_predictions("test")})
LEFT JOIN (SELECT user_id, count(*) AS n FROM history GROUP BY 1) USING (user_id) GROUP BY 1""",
)

RELEVANT_MOVIES = statement(
    SPLIT_HISTORY_CTE,
    """
SELECT user_id, list(movie_id ORDER BY movie_id) AS movie_ids, count(*)::INT AS n_relevant
FROM relevant GROUP BY user_id""",
)

RANKING_METRICS = statement(
    SPLIT_HISTORY_CTE,
    f" lists AS (SELECT 'model' AS variant, * FROM ({top_predictions(10)}))",
    _PER_USER_METRICS_CTE,
    f"SELECT {_MEAN_METRIC_COLUMNS} FROM per_user",
)

SERVED_METRICS_PER_USER = statement(
    SPLIT_HISTORY_CTE,
    f" lists AS (SELECT 'served' AS variant, * FROM ({top_k(SERVED_RECS_SQL, 10)}))",
    _PER_USER_METRICS_CTE,
    "SELECT * EXCLUDE variant FROM per_user",
)

POOLED_PRECISION_RECALL = statement(
    SPLIT_HISTORY_CTE,
    f"""
SELECT count(DISTINCT user_id) AS n_users, count(*) FILTER (rating >= 3.5) AS n_relevant,
       count(rank) FILTER (rating >= 3.5) AS n_hits,
       n_hits / greatest(10 * n_users, 1) AS precision_at_10,
       n_hits / greatest(n_relevant, 1) AS recall_at_10
FROM test LEFT JOIN ({top_predictions(10)}) USING (user_id, movie_id)""",
)

CATALOG_COVERAGE = """
SELECT *, 100 * n_recommended / greatest(n_catalog, 1) AS coverage_pct
FROM (SELECT count(DISTINCT movie_id) AS n_recommended FROM served_recs),
     (SELECT count(*) AS n_catalog FROM movies)"""

INTRA_LIST_DIVERSITY = statement(
    GENRE_SETS_CTE,
    " lists AS (SELECT 'served' AS variant, * FROM served_recs)",
    _MOVIE_PAIRS_CTE,
    "SELECT count(*) AS n_pairs, coalesce(avg(distance), 0) AS diversity FROM pairs",
)

EXPOSURE_BY_POPULARITY = statement(
    VALID_RATINGS_CTE,
    """
counts AS (
  SELECT movie_id, (SELECT count(*) FROM usable r WHERE r.movie_id = m.movie_id) AS rated,
         (SELECT count(*) FROM served_recs s WHERE s.movie_id = m.movie_id) AS listed
  FROM movies m),
deciles AS (
  SELECT *, 10 * (row_number() OVER (ORDER BY rated DESC, movie_id) - 1)
              // count(*) OVER () AS tenth
  FROM counts)""",
    """
SELECT (tenth + 1)::INT AS decile, count(*) AS n_movies, sum(rated)::BIGINT AS n_ratings,
       count(*) FILTER (listed > 0) AS n_recommended, sum(listed)::BIGINT AS n_entries,
       100 * sum(listed) / nullif(sum(sum(listed)) OVER (), 0) AS entry_pct
FROM deciles GROUP BY tenth""",
)

SWEEP_ALPHA = statement(
    SPLIT_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    ALS_LISTS_CTE,
    HYBRID_POOLS_CTE,
    f"""
variants AS (SELECT unnest({["default", *[f"hybrid_{alpha}" for alpha in _ALPHAS]]}) AS variant),
lists AS (
  SELECT 'default' AS variant, * FROM als_lists
  UNION ALL {_HYBRID_VARIANTS}
  UNION ALL FROM variants, content_lists)""",
    _PER_USER_METRICS_CTE,
    _MOVIE_PAIRS_CTE,
    f"""
SELECT variant, {_MEAN_METRIC_COLUMNS},
       100 * (SELECT count(DISTINCT movie_id) FROM lists l WHERE l.variant = v.variant)
         / (SELECT greatest(count(*), 1) FROM movies) AS coverage_pct,
       (SELECT coalesce(avg(distance), 0) FROM pairs p WHERE p.variant = v.variant) AS diversity
FROM variants v LEFT JOIN per_user USING (variant) GROUP BY variant""",
)

COMPARE_COLD_START_METHODS = statement(
    SPLIT_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    f"""
taken AS (SELECT user_id FROM tastes SEMI JOIN relevant USING (user_id) WHERE n_ratings < 5),
chart AS (SELECT movie_id, avg(rating) AS score FROM history GROUP BY 1 HAVING count(*) >= 20),
lists AS (
  SELECT 'als' AS variant, * FROM ({model_lists("FROM taken")})
  UNION ALL SELECT 'content', * FROM content_lists SEMI JOIN taken USING (user_id)
  UNION ALL SELECT 'popular', * FROM ({top_k(filter_unseen("FROM taken, chart"), 10)}))""",
    _PER_USER_METRICS_CTE,
    """
SELECT variant AS method, n AS n_users, count(user_id) AS n_served,
       coalesce(sum(n_hits), 0)::BIGINT AS n_hits,
       coalesce(sum(precision_at_10), 0) / nullif(n, 0) AS precision_at_10,
       coalesce(sum(recall_at_10), 0) / nullif(n, 0) AS recall_at_10
FROM (VALUES ('als'), ('content'), ('popular')) v(variant) LEFT JOIN per_user USING (variant),
     (SELECT count(*) AS n FROM taken)
GROUP BY variant, n""",
)

OVERFETCH_SHORTFALL = statement(
    VALID_RATINGS_CTE,
    f"""
unrated AS (FROM ({top_predictions(50)}) ANTI JOIN usable USING (user_id, movie_id)),
sizes AS (FROM (VALUES (10), (20), (30), (50)) s(pool_size)),
lengths AS (
  SELECT pool_size, least(count(*) FILTER (rank <= pool_size), 10) AS length
  FROM user_factors LEFT JOIN unrated USING (user_id), sizes GROUP BY pool_size, user_id)""",
    """
SELECT pool_size, count(length) AS n_users, count(*) FILTER (length < 10) AS n_short,
       count(*) FILTER (length = 0) AS n_empty, avg(length) AS mean_length
FROM sizes LEFT JOIN lengths USING (pool_size) GROUP BY pool_size""",
)

COMPARE_LIST_VERSIONS = statement(
    SPLIT_HISTORY_CTE,
    f"""
lists AS (
  SELECT 'a' AS variant, * FROM ({top_k(SERVED_RECS_SQL, 10)})
  UNION ALL SELECT 'b', * FROM ({model_lists()}))""",
    _PER_USER_METRICS_CTE,
    """
SELECT count(*) AS n_users, coalesce(sum(a.n_hits), 0)::BIGINT AS hits_a,
       coalesce(sum(b.n_hits), 0)::BIGINT AS hits_b,
       count(*) FILTER (a.n_hits > b.n_hits) AS wins_a,
       count(*) FILTER (b.n_hits > a.n_hits) AS wins_b,
       avg((b.n_hits - a.n_hits) / 10) AS mean_gain,
       stddev_samp((b.n_hits - a.n_hits) / 10) / sqrt(count(*)) AS std_error
FROM per_user a JOIN per_user b USING (user_id) WHERE a.variant = 'a' AND b.variant = 'b'""",
)

HISTORY_VS_RECS = statement(
    VALID_RATINGS_CTE,
    f"""
sections AS (
  SELECT user_id, movie_id, max(rating) AS score, 'history' AS section
  FROM usable WHERE rating >= 3.5 GROUP BY ALL
  UNION ALL SELECT *, 'recommended' FROM ({SERVED_RECS_SQL}))""",
    f"""
SELECT s.*, if(m.movie_id IS NULL, 'Unknown', title) AS title,
       if(m.movie_id IS NULL, 'Unknown', genres) AS genres
FROM ({top_k(f"FROM sections WHERE user_id IN ({REQUESTING_USERS_SQL})", 10, "user_id, section")}) s
LEFT JOIN movies m ON s.movie_id = m.movie_id""",
)
