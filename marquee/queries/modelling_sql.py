"""DuckDB SQL for the train/test split and for scoring with the saved model."""

from marquee.queries.shared_sql import (
    REQUESTING_USERS_SQL,
    VALID_RATINGS_CTE,
    top_predictions,
    with_predictions,
    statement,
)

SPLIT_RATINGS = statement(
    VALID_RATINGS_CTE,
    """
SELECT user_id, movie_id, rating,
       ((user_id::HUGEINT * 1000003 + movie_id) * 48271 % 2147483647 + 2147483647)
         % 2147483647 % 100 >= 80 AS is_test
FROM usable""",
)

PREDICT_RATINGS = statement(
    VALID_RATINGS_CTE,
    f"SELECT * EXCLUDE rated_at FROM ({with_predictions('usable')}) WHERE prediction IS NOT NULL",
)

CANDIDATES_ALL_USERS = top_predictions(30)

CANDIDATES_FOR_USERS = top_predictions(10, REQUESTING_USERS_SQL)

SIMILAR_MOVIES = statement(
    """
vectors AS (
  SELECT movie_id, features::DOUBLE[] AS v FROM movie_factors SEMI JOIN movies USING (movie_id)
  WHERE list_max(features) > 0)""",
    """
SELECT a.movie_id, (row_number() OVER (PARTITION BY a.movie_id
         ORDER BY list_cosine_similarity(a.v, b.v) DESC, b.movie_id))::INT AS rank,
       b.movie_id AS similar_movie_id, list_cosine_similarity(a.v, b.v) AS similarity
FROM vectors a, vectors b WHERE a.movie_id <> b.movie_id QUALIFY rank <= 10""",
)
