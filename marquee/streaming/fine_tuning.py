"""Incremental fine-tuning of a saved model on the rating stream between full retraining runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.model import FactorModel
from marquee.operators.alternation import (
    MOMENTS_SCHEMA,
    PAIRS_SCHEMA,
    SideSolver,
    add_moments,
    partial_moments,
    pool_pairs,
    rated_pairs,
    solve_moments,
)
from marquee.operators.joins import repartition_bounded, lookup, upsert_by_key
from marquee.sources.storage import materialize
from marquee.streaming.job import StreamingJob, valid_events

_VECTORS_SCHEMA = "side string, id bigint, n_ratings bigint, features array<float>"


def _moment_contributions(
    pairs: DataFrame, users: DataFrame, max_pairs: int, sign: int = 1
) -> DataFrame:
    """Join pairs to user vectors as contributions to movie moments. Use `sign=-1` to retract them."""
    joined = lookup(
        pairs, users.select("user_id", "features"), "user_id", most_facts=max_pairs
    )
    return joined.withColumns({"id": col("movie_id"), "weight": sign * col("weight")})


class ModelFineTuner(StreamingJob):
    """Runs one exact ALS iteration per micro-batch, updating only the affected vectors.

    Users in the batch are re-solved from all their ratings. The moments of each movie's ratings are
    stored, so replacing those users' old contributions with new ones also solves their movies
    exactly, without rereading other users' ratings. A new user or movie gets a vector as soon as it
    shares a rating with a movie or user that has one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, model: FactorModel
    ):
        super().__init__(spark, folder)
        self._history = history
        self._saved = model.bare()
        self._settings = model.update_settings()
        self.pairs = self.keyed_table("pairs", PAIRS_SCHEMA, ["user_id"])
        self.moments = self.keyed_table("movie_moments", MOMENTS_SCHEMA, ["id"])
        self.vectors = self.keyed_table("vectors", _VECTORS_SCHEMA, ["side", "id"])

    def prepare(self) -> None:
        def compute_initial_moments() -> DataFrame:
            pairs = self.pairs.read()
            contributions = _moment_contributions(
                pairs, self._saved.users, pairs.count()
            )
            return add_moments(partial_moments(contributions, self._settings))

        self.vectors.start_with(
            lambda: self._saved.rows().withColumn("n_ratings", lit(0))
        )
        self.pairs.start_with(lambda: rated_pairs(self._history))
        self.moments.start_with(compute_initial_moments)

    def transform(self, events: DataFrame) -> DataFrame:
        return valid_events(events).select("user_id", "movie_id", "rating")

    def absorb(self, batch: DataFrame, version: int) -> None:
        old_pairs = materialize(self.pairs.read(version - 1, keys=batch))
        combined_pairs = old_pairs.unionByName(rated_pairs(batch))
        max_pairs = combined_pairs.count()
        repartitioned = repartition_bounded(
            combined_pairs, ["user_id", "movie_id"], max_pairs
        )
        self.pairs.upsert(pool_pairs(repartitioned), version)
        new_pairs = self.pairs.changed_in(version)
        ids = FactorModel(
            new_pairs.select("user_id"), new_pairs.select("movie_id")
        ).rows()
        old_model = FactorModel.from_rows(
            materialize(self.vectors.read(version - 1, keys=ids))
        ).bare()

        users = materialize(
            SideSolver(new_pairs, "user", self._settings).solve(old_model.movies)
        )
        added = _moment_contributions(
            new_pairs, upsert_by_key(old_model.users, users, "user_id"), max_pairs
        )
        removed = _moment_contributions(old_pairs, old_model.users, max_pairs, -1)
        moment_deltas = partial_moments(added.union(removed), self._settings)
        self.moments.merge(moment_deltas, add_moments, version)

        movies = solve_moments(self.moments.changed_in(version), self._settings)
        tuned = FactorModel(users, movies.withColumnRenamed("id", "movie_id"))
        self.vectors.upsert(tuned.rows(), version)

    def model(self, as_of: int | None = None) -> FactorModel:
        """Return the fine-tuned model, ready for scoring or saving."""
        tuned = FactorModel.from_rows(self.vectors.read(as_of)).bare()
        return replace(tuned, settings=self._saved.settings)

    def result(self) -> DataFrame:
        """Return all vectors. `n_ratings` counts the ratings in the last solve, or is 0 if untuned."""
        is_tuned = (col("n_ratings") > 0).alias("is_tuned")
        return self.vectors.read().select(
            "side", "id", is_tuned, "n_ratings", "features"
        )
