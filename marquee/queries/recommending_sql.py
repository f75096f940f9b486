"""DuckDB SQL for the recommendation queries."""

from marquee.queries.shared_sql import (
    ALL_PREDICTIONS_SQL,
    CONTENT_LISTS_CTE,
    GENRE_SETS_CTE,
    LIVE_HISTORY_CTE,
    LIKED_GENRES_CTE,
    SERVED_RECS_SQL,
    USER_PROFILES_CTE,
    VALID_RATINGS_CTE,
    FULL_HISTORY_CTE,
    top_content_matches,
    jaccard,
    model_lists,
    top_k,
    statement,
    filter_unseen,
)

_TOP_TAGS_CTE = """
tags AS (
  SELECT user_id, movie_id, lower(trim(tag_text, ' ')) AS tag FROM movie_tags
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tag <> ''),
top_tags AS (
  SELECT movie_id,
         (row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag))::INT AS rank,
         tag, n_users
  FROM (SELECT movie_id, tag, count(DISTINCT user_id) AS n_users FROM tags GROUP BY ALL)
  QUALIFY rank <= 5)"""

_MEAN_RATINGS_CTE = """
means AS (SELECT movie_id, avg(rating) AS score, count(*) AS n_ratings FROM usable GROUP BY 1)"""

_NEW_USERS_CTE = """
newcomers AS (FROM viewers ANTI JOIN usable USING (user_id))"""

RECOMMEND_ALS = statement(FULL_HISTORY_CTE, model_lists())

RECOMMEND_ALS_FILLED = statement(
    FULL_HISTORY_CTE, top_k(filter_unseen(ALL_PREDICTIONS_SQL), 10)
)

USER_GENRE_PROFILES = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    """
SELECT user_id, array_to_string(t.profile, '|') AS profile, len(t.profile)::INT AS n_genres
FROM tastes t WHERE len(t.profile) > 0""",
)

MOVIE_TOP_TAGS = statement(_TOP_TAGS_CTE, "FROM top_tags")

RECOMMEND_CONTENT = statement(
    FULL_HISTORY_CTE, USER_PROFILES_CTE, CONTENT_LISTS_CTE, "FROM content_lists"
)

RECOMMEND_BY_TITLE_WORDS = statement(
    FULL_HISTORY_CTE,
    r"""
words AS (
  SELECT movie_id, list_distinct(
    [lower(w) FOR w IN regexp_extract_all(coalesce(title, ''), '\pL+')]) AS tokens
  FROM movies),
profiles AS (
  SELECT user_id, list_distinct(flatten(list(coalesce(tokens, [])))) AS profile
  FROM history LEFT JOIN words USING (movie_id) GROUP BY user_id HAVING count(*) < 5)""",
    f"FROM ({top_content_matches('FROM profiles', 'words')}) WHERE score > 0",
)

RECOMMEND_BY_TAGS = statement(
    VALID_RATINGS_CTE,
    _TOP_TAGS_CTE,
    """
history AS (SELECT user_id, movie_id FROM usable UNION SELECT user_id, movie_id FROM tags),
tag_sets AS (
  SELECT movie_id, list(tag) AS tokens FROM top_tags SEMI JOIN movies USING (movie_id) GROUP BY 1),
profiles AS (SELECT user_id, list(DISTINCT tag) AS profile FROM tags GROUP BY 1)""",
    f"FROM ({top_content_matches('FROM profiles', 'tag_sets')}) WHERE score > 0",
)

RECOMMEND_FROM_QUESTIONNAIRE = statement(
    FULL_HISTORY_CTE,
    GENRE_SETS_CTE,
    LIKED_GENRES_CTE,
    top_content_matches(
        "FROM picks ANTI JOIN usable USING (user_id) WHERE len(profile) > 0"
    ),
)

RECOMMEND_POPULAR = statement(
    VALID_RATINGS_CTE,
    _MEAN_RATINGS_CTE,
    _NEW_USERS_CTE,
    top_k("SELECT user_id, means.* FROM newcomers, means", 10),
)

RECOMMEND_BY_DEMOGRAPHICS = statement(
    VALID_RATINGS_CTE,
    _NEW_USERS_CTE,
    """
group_means AS (
  SELECT gender, age_band, movie_id, avg(rating) AS score, count(*) AS n_ratings
  FROM usable JOIN viewers USING (user_id) JOIN movies USING (movie_id)
  GROUP BY ALL HAVING count(*) >= 5),
offered AS (
  SELECT user_id, movie_id, score, n_ratings FROM newcomers n JOIN group_means g
    ON n.gender IS NOT DISTINCT FROM g.gender AND n.age_band IS NOT DISTINCT FROM g.age_band)""",
    top_k("FROM offered", 10),
)

RECOMMEND_WITH_FALLBACKS = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    LIKED_GENRES_CTE,
    _MEAN_RATINGS_CTE,
    f"""
by_served AS ({top_k(filter_unseen(f"FROM ({SERVED_RECS_SQL}) SEMI JOIN movies USING (movie_id)"), 10)}),
waiting AS (SELECT user_id FROM viewers ANTI JOIN by_served USING (user_id)),
by_profile AS ({top_content_matches("FROM tastes JOIN waiting USING (user_id) WHERE len(profile) > 0")}),
by_picks AS ({top_content_matches("FROM picks JOIN waiting USING (user_id) WHERE len(profile) > 0")}),
by_means AS ({top_k(filter_unseen("FROM means SEMI JOIN movies USING (movie_id), waiting"), 10)}),
offers AS (
  SELECT *, 'served' AS source, 1 AS choice FROM by_served SEMI JOIN viewers USING (user_id)
  UNION ALL SELECT *, 'content', 2 FROM by_profile
  UNION ALL SELECT *, 'questionnaire', 3 FROM by_picks
  UNION ALL SELECT *, 'popular', 4 FROM by_means)""",
    "SELECT * EXCLUDE choice FROM offers QUALIFY choice = min(choice) OVER (PARTITION BY user_id)",
)

AUDIENCE_FOR_NEW_MOVIES = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    f"""
scored AS (
  SELECT movie_id, user_id, {jaccard("profile", "tokens")} AS score
  FROM genre_sets ANTI JOIN movie_factors USING (movie_id), tastes)""",
    """
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, user_id))::INT AS rank,
       user_id, score
FROM scored ANTI JOIN history USING (user_id, movie_id) WHERE score > 0 QUALIFY rank <= 10""",
)

LIST_GENRE_AFFINITY = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    """
sets AS (
  SELECT user_id, movie_id, coalesce(profile, []) AS a, coalesce(tokens, []) AS b
  FROM served_recs LEFT JOIN tastes USING (user_id) LEFT JOIN genre_sets USING (movie_id))""",
    f"""
SELECT user_id, movie_id, len(list_intersect(a, b))::INT AS n_shared,
       {jaccard("a", "b")} AS similarity
FROM sets""",
)

PRUNE_SEEN_FROM_LISTS = statement(
    LIVE_HISTORY_CTE, top_k(filter_unseen(SERVED_RECS_SQL), 10)
)

NORMALIZE_LIST_SCORES = """
SELECT user_id, movie_id, (pred_rating - min(pred_rating) OVER w)
         / (max(pred_rating) OVER w - min(pred_rating) OVER w + 1e-9) AS scaled_score
FROM served_recs WINDOW w AS (PARTITION BY user_id)"""

OVERRIDE_COLD_USERS = statement(
    FULL_HISTORY_CTE,
    USER_PROFILES_CTE,
    CONTENT_LISTS_CTE,
    f"""
SELECT *, 'content' AS source FROM content_lists
UNION ALL SELECT *, 'served' FROM ({top_k(SERVED_RECS_SQL)}) ANTI JOIN content_lists USING (user_id)""",
)
