"""Brute-force reference implementations of the factor model's computations."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests.support import to_sorted_rows

Vectors = dict[int, np.ndarray]


def collect_vectors(factors: DataFrame) -> Vectors:
    rows = to_sorted_rows(factors.select(factors.columns[0], "features"))
    return {key: np.array(vector) for key, vector in rows}


def triples_of(ratings: DataFrame) -> list[tuple]:
    return to_sorted_rows(ratings.select("user_id", "movie_id", "rating"))


def swap_user_and_movie(triples: list[tuple]) -> list[tuple]:
    return [(movie, user, rating) for user, movie, rating in triples]


def solve_nonnegative_ridge(
    factors: np.ndarray, ratings: np.ndarray, reg: float
) -> tuple[np.ndarray, float]:
    """Return (solution, loss) of non-negative ridge regression by the Lawson-Hanson active set method."""
    ridge = reg * len(ratings)
    gram = factors.T @ factors + ridge * np.eye(factors.shape[1])
    rhs = factors.T @ ratings
    x = np.zeros(len(rhs))
    free = np.zeros(len(rhs), dtype=bool)
    while (neg_gradient := np.where(free, 0, rhs - gram @ x)).max() > 1e-9:
        free[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(rhs))
            candidate[free] = np.linalg.solve(gram[np.ix_(free, free)], rhs[free])
            if not (infeasible := free & (candidate <= 0)).any():
                break
            x += (x[infeasible] / (x - candidate)[infeasible]).min() * (candidate - x)
            free &= x > 1e-14
        x = candidate
    return x, float(((ratings - factors @ x) ** 2).sum() + ridge * x @ x)


def solve_all(
    triples: list[tuple], fixed_factors: Vectors, reg: float = 0.1
) -> dict[int, tuple]:
    """Solve one ALS half-step from (id, fixed_id, rating) rows, returning {id: (n_ratings, loss, vector)}."""
    rows_by_key = defaultdict(list)
    for key, fixed_id, rating in triples:
        if fixed_id in fixed_factors:
            rows_by_key[key].append([*fixed_factors[fixed_id], rating])
    solutions = {}
    for key, rows in rows_by_key.items():
        vector, loss = solve_nonnegative_ridge(
            np.array(rows)[:, :-1], np.array(rows)[:, -1], reg
        )
        solutions[key] = (len(rows), loss, vector)
    return solutions


def extract_vectors(solutions: dict[int, tuple]) -> Vectors:
    return {key: solution[-1] for key, solution in solutions.items()}


def objective(
    triples: list[tuple], users: Vectors, movies: Vectors, reg: float = 0.1
) -> float:
    observations = (
        (users[user], movies[movie], rating) for user, movie, rating in triples
    )
    return sum(
        (rating - u @ v) ** 2 + reg * (u @ u + v @ v) for u, v, rating in observations
    )


def rmse(triples: list[tuple], users: Vectors, movies: Vectors) -> float:
    scorable = [row for row in triples if row[0] in users and row[1] in movies]
    return float(np.sqrt(objective(scorable, users, movies, reg=0) / len(scorable)))


def assert_vectors_close(
    actual: Vectors, expected: Vectors, tolerance: float = 1e-4
) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        np.testing.assert_allclose(
            actual[key], vector, atol=tolerance, err_msg=f"id {key}"
        )
