"""Tests for model training and updates, using brute-force solutions and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pytest

from marquee.model import FactorModel
from marquee.operators.refit import union_ratings
from marquee.operators.splitting import split_into_folds
from marquee.plans import upkeep
from marquee.settings import AlsSettings
from marquee.sources.models import load_model, save_model
from marquee.sources.tables import Tables
from tests.brute_force import (
    rmse,
    solve_all,
    triples_of,
    collect_vectors,
)
from tests.support import to_sorted_rows


def _collect_factors(factors_df):
    model = FactorModel.from_rows(factors_df)
    return collect_vectors(model.users), collect_vectors(model.movies)


def _filter_scorable_ratings(test: list[tuple], train: list[tuple]) -> list[tuple]:
    user_ids = {row[0] for row in train}
    movie_ids = {row[1] for row in train}
    return [row for row in test if row[0] in user_ids and row[1] in movie_ids]


def _compute_baseline_rmse(test: list[tuple], train: list[tuple]) -> float:
    mean = np.mean([row[2] for row in train])
    return float(
        np.sqrt(
            np.mean(
                [(row[2] - mean) ** 2 for row in _filter_scorable_ratings(test, train)]
            )
        )
    )


def _assert_solutions_match(actual_df, expected: dict) -> None:
    rows = to_sorted_rows(
        actual_df.select(actual_df.columns[0], "n_ratings", "loss", "features")
    )
    assert [row[0] for row in rows] == sorted(expected) != []
    for key, n_ratings, loss, features in rows:
        assert (n_ratings, loss) == pytest.approx(expected[key][:2])
        assert features == pytest.approx(expected[key][2], abs=1e-5)


def test_folds_partition_ratings_and_keep_duplicate_pairs_together(spark, awkward_dir):
    ratings_df = Tables(spark, awkward_dir).ratings()
    folds = [
        tuple(map(triples_of, fold))
        for fold in split_into_folds(ratings_df, 3, seed=42)
    ]
    assert sorted(row for _, test in folds for row in test) == triples_of(ratings_df)
    for train, test in folds:
        assert sorted(train + test) == triples_of(ratings_df)
        assert not {row[:2] for row in train} & {row[:2] for row in test}


def test_fold_in_users_uses_saved_regularization(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    settings = AlsSettings(tables.model().rank, reg_param=0.5)
    save_model(replace(tables.model(), settings=settings), f"{tmp_path}/old")
    saved_model = load_model(spark, f"{tmp_path}/old")
    updated_users_df = upkeep.fold_in_users(
        saved_model, tables.ratings(), tables.events(), f"{tmp_path}/new"
    )
    triples = triples_of(
        union_ratings(tables.ratings(), tables.events()).join(
            updated_users_df, "user_id"
        )
    )
    _assert_solutions_match(
        updated_users_df,
        solve_all(triples, collect_vectors(saved_model.movies), reg=0.5),
    )
    assert load_model(spark, f"{tmp_path}/new").settings == settings
