"""Streaming updates to the batch-generated recommendation lists."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, size

from marquee.model import FactorModel
from marquee.operators.lists import (
    LIST_SCHEMA,
    exclude_seen,
    union_with_source,
    rank_entries,
)
from marquee.operators.search import top_k_by_dot_product, top_k_by_jaccard
from marquee.operators.tastes import (
    combine_tastes,
    build_genre_catalog,
    build_user_profiles,
)
from marquee.session import run_concurrently
from marquee.settings import ListSettings
from marquee.sources.storage import materialize
from marquee.sources.tables import SCHEMAS
from marquee.streaming.job import StreamingJob, valid_events

_USER_PROFILES_SCHEMA = (
    "user_id bigint, n_ratings bigint, profile array<string>, seen array<bigint>"
)


class ListRefresher(StreamingJob):
    """Replaces a user's entire recommendation list whenever they rate a movie.

    Warm users with a factor vector get ALS recommendations. Other users with a genre profile get
    content-based recommendations. The rest keep their served entries, minus newly rated movies.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        served: DataFrame,
        movies: DataFrame,
        model: FactorModel,
        settings: ListSettings = ListSettings(),
    ):
        super().__init__(spark, folder)
        self._history = history
        self._served = served
        self._catalog = build_genre_catalog(movies)
        self._model = model.bare()
        self._settings = settings
        self.tastes = self.keyed_table("tastes", _USER_PROFILES_SCHEMA, ["user_id"])
        self.vectors = self.keyed_table("vectors", SCHEMAS["user_factors"], ["user_id"])
        self.lists = self.keyed_table("lists", LIST_SCHEMA, ["user_id"])

    def _summarize(self, ratings: DataFrame) -> DataFrame:
        return build_user_profiles(ratings, self._catalog, self._model.movies)

    def prepare(self) -> None:
        init_tasks = [
            partial(self.tastes.start_with, lambda: self._summarize(self._history)),
            partial(self.vectors.start_with, lambda: self._model.users),
            partial(
                self.lists.start_with,
                lambda: union_with_source(served=rank_entries(self._served)),
            ),
        ]
        run_concurrently(self.spark, init_tasks)

    def transform(self, events: DataFrame) -> DataFrame:
        return valid_events(events)

    def absorb(self, batch: DataFrame, version: int) -> None:
        self.tastes.merge(self._summarize(batch), combine_tastes, version)
        profiles = self.tastes.changed_in(version)
        users = materialize(
            profiles.join(self.vectors.read(keys=batch), "user_id", "left")
        )

        length = self._settings.length
        pool_size = self._settings.pool
        use_als = isnotnull("features") & (
            col("n_ratings") >= self._settings.cold_threshold
        )
        has_profile = size("profile") > 0
        als_users = users.filter(use_als).select("user_id", "features", "seen")
        content_users = users.filter(~use_als & has_profile).select(
            "user_id", col("profile").alias("tokens"), "seen"
        )
        fallback_users = users.filter(~use_als & ~has_profile).select("user_id")
        existing_lists = self.lists.read(keys=fallback_users)
        lists = union_with_source(
            als=top_k_by_dot_product(als_users, self._model.movies, length, pool_size),
            content=top_k_by_jaccard(content_users, self._catalog, length),
            served=rank_entries(exclude_seen(existing_lists, batch)),
        )
        self.lists.upsert(lists, version, keys=users)

    def result(self) -> DataFrame:
        return self.lists.read()
