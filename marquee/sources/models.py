"""Model persistence: one Parquet table partitioned by side (user or movie), written in one job.

Every row also stores the training settings. The overhead is negligible in Parquet, and a partial
write cannot leave factor vectors without their settings.
"""

from dataclasses import asdict, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from marquee.model import FactorModel
from marquee.settings import AlsSettings
from marquee.sources import storage

_SETTINGS_TYPE = "struct<rank: int, reg_param: double, max_iter: int, seed: bigint>"
MODEL_SCHEMA = (
    f"side string, id bigint, features array<float>, settings {_SETTINGS_TYPE}"
)

# Entries expected in a model directory, in either this layout or MLlib's.
_MODEL_PARTS_GLOB = "{side=user,side=movie,userFactors,itemFactors,metadata}"


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the path contains anything other than a saved model."""
    storage.require_only_matching_entries(
        spark, path, _MODEL_PARTS_GLOB, "a saved model"
    )


def save_model(model: FactorModel, path: str, with_counts: bool = False) -> FactorModel:
    """Save a model and its settings, overwriting any existing model, and return the saved copy.

    If `with_counts` is set, each vector's `n_ratings` is saved too. Raises if the directory
    contains anything other than a model, or if the model is being read from it.
    """
    spark = model.users.sparkSession
    factors_df = model.bare().rows()
    schema = MODEL_SCHEMA
    if with_counts:
        factors_df = model.rows().select(
            *factors_df.columns, col("n_ratings").cast("bigint")
        )
        schema += ", n_ratings bigint"
    if storage.exists(spark, path):
        require_replaceable(spark, path)
        if storage.reads_from_folder(factors_df, path):
            raise ValueError(
                f"The model is read from {path}, so it must be saved elsewhere"
            )
    settings_col = lit(None)
    if model.settings:
        settings_col = struct(*map(lit, asdict(model.settings).values()))
    writer = factors_df.withColumn(
        "settings", settings_col.cast(_SETTINGS_TYPE)
    ).write.partitionBy("side")
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    return _model_from_rows(_read_parquet(spark, path, schema), model.settings)


def load_model(spark: SparkSession, path: str) -> FactorModel:
    """Load a model written by `save_model` or by MLlib's ALSModel, which saves no settings."""
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No saved model at {path}")
    if storage.exists(spark, f"{path}/userFactors"):
        als_model = ALSModel.load(path)
        id_col = col("id").cast("bigint")
        return FactorModel(
            als_model.userFactors.select(id_col.alias("user_id"), "features"),
            als_model.itemFactors.select(id_col.alias("movie_id"), "features"),
        )
    factors_df = _read_parquet(spark, path)
    first_row = factors_df.select("settings").first()
    settings = (
        first_row and first_row.settings and AlsSettings(**first_row.settings.asDict())
    )
    return _model_from_rows(factors_df, settings)


def _read_parquet(
    spark: SparkSession, path: str, schema: str = MODEL_SCHEMA
) -> DataFrame:
    return spark.read.schema(schema).parquet(storage.escape_glob(path))


def _model_from_rows(
    factors_df: DataFrame, settings: AlsSettings | None
) -> FactorModel:
    return replace(
        FactorModel.from_rows(factors_df.drop("settings")), settings=settings
    )
