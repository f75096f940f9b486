"""DuckDB SQL for the lookup service's tables and API responses."""

from marquee.queries.shared_sql import SERVED_RECS_SQL, top_k, statement


def _strip_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


_SEARCH_TITLES_CTE = f"""
titled AS (SELECT *, {_strip_whitespace("string_split(title, '(')[1]")} AS search_title FROM movies)"""

_MOVIE_DETAILS_CTE = f"""{_SEARCH_TITLES_CTE},
matches AS (
  SELECT query_text AS search_title, hits[1] AS hit FROM title_searches
  WHERE outcome = 'ok' AND len(hits) > 0
  QUALIFY 1 = row_number() OVER (PARTITION BY query_text ORDER BY searched_at, search_id)),
cards AS (SELECT *, true AS catalogued FROM titled LEFT JOIN matches USING (search_title))"""

_LIST_REQUESTS_CTE = """
asked AS (
  SELECT request_id, user_id,
         if(regexp_full_match(limit_arg, ' *[+-]?[0-9]+ *'),
            greatest(1, least(TRY_CAST(limit_arg AS DOUBLE), 50)), 10)::INT AS rec_limit
  FROM api_requests WHERE route = 'recommend')"""


def _detail_columns(condition: str) -> str:
    return f"""
       if({condition}, if(hit.poster_path <> '', 'https://img.example/w500' || hit.poster_path,
                      '/static/default_poster.jpg'), NULL) AS poster_url,
       if({condition}, coalesce(hit.overview, ''), NULL) AS overview,
       if({condition}, coalesce(hit.release_date, ''), NULL) AS release_date,
       if({condition}, coalesce(hit.vote_average, 0), NULL) AS vote_average"""


EXPORT_CATALOG_CSV = """
SELECT movie_id, nullif(title, '') AS title,
       [g FOR g IN string_split(coalesce(genres, ''), '|') IF g <> ''] AS genre_list
FROM movies"""

PUBLISH_SERVING_TABLES = """
SELECT user_id, list(s.movie_id ORDER BY pred_rating DESC, s.movie_id) AS movie_ids,
       max(pred_rating) AS top_score, count(m.movie_id) AS n_catalogued
FROM served_recs s LEFT JOIN movies m ON s.movie_id = m.movie_id GROUP BY user_id"""

ANSWER_RECOMMEND_REQUESTS = statement(
    _MOVIE_DETAILS_CTE,
    _LIST_REQUESTS_CTE,
    f"""
SELECT request_id, a.user_id, if(l.rank IS NULL, 404, 200) AS status, coalesce(l.rank, 0) AS rank,
       l.movie_id, CASE WHEN catalogued THEN title WHEN l.rank > 0 THEN 'Unknown' END AS title,
       CASE WHEN catalogued THEN genres WHEN l.rank > 0 THEN 'Unknown' END AS genres,
       {_detail_columns("l.rank > 0")}
FROM asked a LEFT JOIN ({top_k(SERVED_RECS_SQL)}) l ON a.user_id = l.user_id AND l.rank <= rec_limit
LEFT JOIN cards c ON l.movie_id = c.movie_id""",
)

LOOKUP_RECS_CATALOG_ONLY = statement(
    _LIST_REQUESTS_CTE,
    """
lists AS (
  SELECT user_id, list(movie_id ORDER BY pred_rating DESC, movie_id) AS everything
  FROM served_recs SEMI JOIN movies USING (movie_id) GROUP BY user_id)""",
    """
SELECT asked.*, if(everything IS NULL, 404, 200) AS status,
       coalesce(everything[:rec_limit], []) AS movie_ids
FROM asked LEFT JOIN lists USING (user_id)""",
)

ANSWER_MOVIE_REQUESTS = statement(
    _MOVIE_DETAILS_CTE,
    f"""
SELECT request_id, movie_id, if(catalogued, 200, 404) AS status, title, genres,
       {_detail_columns("catalogued")}
FROM api_requests LEFT JOIN cards USING (movie_id) WHERE route = 'movie'""",
)

SERVING_COUNTS = """
SELECT count(DISTINCT user_id) AS n_users, (SELECT count(*) FROM movies) AS n_movies
FROM served_recs"""

CATALOG_TITLE_FEATURES = statement(
    _SEARCH_TITLES_CTE,
    rf"""
SELECT movie_id, search_title, if(dated, {_strip_whitespace("title[:-7]")}, title) AS display_title,
       if(dated, TRY_CAST(title[-5:-2] AS INT), NULL) AS release_year,
       [g FOR g IN string_split(genres, '|') IF g <> ''][1] AS primary_genre
FROM (SELECT *, regexp_matches(title, '\([0-9]{{4}}\)$') AS dated FROM titled)""",
)

ENRICH_CATALOG = statement(
    _MOVIE_DETAILS_CTE,
    f"SELECT movie_id, hit.external_id AS external_id, {_detail_columns('true')} FROM cards",
)

METADATA_RETRY_QUEUE = statement(
    _SEARCH_TITLES_CTE,
    """
wanted AS (
  SELECT search_title, count(DISTINCT movie_id) AS n_movies, count(user_id) AS n_entries
  FROM titled LEFT JOIN served_recs USING (movie_id) WHERE search_title <> '' GROUP BY 1)""",
    """
SELECT search_title, n_movies, n_entries, count(*) FILTER (outcome = 'ok') AS n_empty,
       count(*) FILTER (outcome <> 'ok') AS n_failed, max(searched_at) AS last_tried_at
FROM wanted LEFT JOIN title_searches ON query_text = search_title
GROUP BY ALL HAVING count(*) FILTER (outcome = 'ok' AND len(hits) > 0) = 0""",
)
