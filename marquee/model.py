"""Matrix factorization model: the dot product of a user and a movie vector predicts a rating."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marquee.settings import AlsSettings

OTHER_SIDE = {"user": "movie", "movie": "user"}


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for `users` (user_id, features) and `movies` (movie_id, features).

    Both may have extra columns, such as the number of ratings used to fit each vector. `settings`
    holds the training settings, if known.
    """

    users: DataFrame
    movies: DataFrame
    settings: AlsSettings | None = None

    @classmethod
    def from_rows(cls, df: DataFrame) -> "FactorModel":
        """Build a model from the combined table returned by `rows`."""

        def select_side(side: str) -> DataFrame:
            vectors = df.filter(col("side") == side).drop("side")
            return vectors.withColumnRenamed("id", f"{side}_id")

        return cls(select_side("user"), select_side("movie"))

    @cached_property
    def rank(self) -> int:
        """The number of latent factors. Defaults to 1 for an empty model with no settings."""
        if self.settings:
            return self.settings.rank
        first_row = (
            self.movies.select("features").first()
            or self.users.select("features").first()
        )
        return len(first_row.features) if first_row else 1

    def update_settings(self) -> AlsSettings:
        """Return the settings for incremental updates: the model's own, or else the defaults."""
        return self.settings or AlsSettings(self.rank)

    def rows(self) -> DataFrame:
        """Union the user and movie factors into one table whose first columns are (side, id)."""

        def with_side_label(vectors: DataFrame, side: str) -> DataFrame:
            id_col = f"{side}_id"
            return vectors.select(
                lit(side).alias("side"), col(id_col).alias("id"), "*"
            ).drop(id_col)

        return with_side_label(self.users, "user").unionByName(
            with_side_label(self.movies, "movie")
        )

    def bare(self) -> "FactorModel":
        """Return the model with only its id and `features` columns."""
        users = self.users.select("user_id", "features")
        return FactorModel(
            users, self.movies.select("movie_id", "features"), self.settings
        )
