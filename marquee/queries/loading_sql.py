"""DuckDB SQL for the file loading and upsert queries."""

from marquee.queries.shared_sql import (
    RATING_EVENTS_CTE,
    IS_VALID_RATING,
    VALID_RATINGS_CTE,
    statement,
)


def _id(expr: str) -> str:
    return f"""
  CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS BIGINT) END"""


def _parse_number(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def _split_fields(lines_sql: str, file_stem: str, columns: list[str]) -> str:
    """Build SQL that splits .csv and .dat lines into (folder, file_name, f) rows.

    `f` is the list of field values, in the same order as `columns`.
    """
    return f"""
  WITH quoted AS (
    SELECT folder, file_name, line_no,
           [nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS f
    FROM ({lines_sql}) WHERE file_name = '{file_stem}.csv')
  SELECT folder, l.file_name, [l.f[list_position(h.f, name)] FOR name IN {columns}] AS f
  FROM quoted l JOIN quoted h USING (folder)
  WHERE h.line_no = 1 AND l.line_no > 1 AND list_has_all(h.f, {columns})
  UNION ALL
  SELECT folder, file_name, string_split(line, '::') AS f
  FROM ({lines_sql}) WHERE file_name = '{file_stem}.dat' AND len(f) >= 3"""


def _select_preferred_file(table: str) -> str:
    return f"SELECT folder, min(file_name) AS file_name FROM {table} GROUP BY folder"


_RATING_LINES_SQL = "SELECT *, raw_line AS line FROM rating_lines"
_MOVIE_LINES_SQL = """
  SELECT *, CASE WHEN file_name = 'movies.csv' THEN decode(raw_line) ELSE array_to_string(
    [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], '') END AS line
  FROM movie_lines"""

_PARSED_RATINGS_CTE = f"""
parsed_ratings AS (
  SELECT folder, file_name, {_id("f[1]")} AS user_id, {_id("f[2]")} AS movie_id,
         {_parse_number("f[3]")} AS rating
  FROM ({_split_fields(_RATING_LINES_SQL, "ratings", ["userId", "movieId", "rating"])}) WHERE {IS_VALID_RATING}),
delivered_ratings AS (
  FROM parsed_ratings SEMI JOIN ({_select_preferred_file("rating_lines")}) USING (folder, file_name))"""

_PARSED_MOVIES_CTE = f"""
parsed_movies AS (
  SELECT folder, file_name, {_id("f[1]")} AS movie_id, f[2] AS title, f[3] AS genres
  FROM ({_split_fields(_MOVIE_LINES_SQL, "movies", ["movieId", "title", "genres"])})
  WHERE movie_id IS NOT NULL),
delivered_movies AS (
  FROM parsed_movies SEMI JOIN ({_select_preferred_file("movie_lines")}) USING (folder, file_name))"""

LOAD_RATINGS_DAT = statement(
    _PARSED_RATINGS_CTE,
    "SELECT * EXCLUDE file_name FROM parsed_ratings WHERE file_name = 'ratings.dat'",
)

LOAD_RATINGS_CSV = statement(
    _PARSED_RATINGS_CTE,
    "SELECT * EXCLUDE file_name FROM parsed_ratings WHERE file_name = 'ratings.csv'",
)

LOAD_MOVIES_DAT = statement(
    _PARSED_MOVIES_CTE,
    "SELECT * EXCLUDE file_name FROM parsed_movies WHERE file_name = 'movies.dat'",
)

LOAD_MOVIES_CSV = statement(
    _PARSED_MOVIES_CTE,
    "SELECT * EXCLUDE file_name FROM parsed_movies WHERE file_name = 'movies.csv'",
)

LOAD_DELIVERED_RATINGS = statement(
    _PARSED_RATINGS_CTE, "SELECT * EXCLUDE file_name FROM delivered_ratings"
)

LOAD_DELIVERED_MOVIES = statement(
    _PARSED_MOVIES_CTE, "SELECT * EXCLUDE file_name FROM delivered_movies"
)

CHECK_DATASET_FOLDERS = statement(
    _PARSED_RATINGS_CTE,
    f"""
SELECT folder, r.file_name AS ratings_file, m.file_name AS movies_file,
       r.file_name IS NOT NULL AND m.file_name IS NOT NULL AS ready, count(rating) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ({_select_preferred_file("rating_lines")}) r FULL JOIN ({_select_preferred_file("movie_lines")}) m USING (folder)
LEFT JOIN delivered_ratings USING (folder) GROUP BY ALL""",
)

UPSERT_RATINGS = statement(
    VALID_RATINGS_CTE,
    RATING_EVENTS_CTE,
    """
SELECT user_id, movie_id, rating, rated_at, origin
FROM (SELECT *, 'history' AS origin FROM usable
      UNION ALL BY NAME SELECT *, 'feed' AS origin FROM feed)
QUALIFY 1 = row_number() OVER (PARTITION BY user_id, movie_id
  ORDER BY rated_at DESC NULLS LAST, origin = 'feed' DESC, event_id DESC, rating DESC)""",
)

UPSERT_CATALOG = statement(
    _PARSED_MOVIES_CTE,
    """
winners AS (
  SELECT movie_id, nullif(title, '') AS t, nullif(genres, '') AS g FROM delivered_movies
  QUALIFY 1 = row_number() OVER (
    PARTITION BY movie_id ORDER BY folder DESC, t DESC NULLS LAST, g DESC NULLS LAST)),
stored AS (SELECT movie_id, nullif(title, '') AS t, nullif(genres, '') AS g FROM movies)""",
    """
SELECT w.movie_id, w.t AS title, w.g AS genres,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN w.t IS DISTINCT FROM s.t OR w.g IS DISTINCT FROM s.g THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM winners w LEFT JOIN stored s ON w.movie_id = s.movie_id
UNION ALL SELECT movie_id, t, g, 'unchanged' FROM stored ANTI JOIN winners USING (movie_id)""",
)
