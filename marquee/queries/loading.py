"""Queries that parse raw files into typed rows and upsert new data into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee.plans import upkeep
from marquee.plans.loading import check_deliveries
from marquee.sources.deliveries import Deliveries
from marquee.sources.staging import stage_deliveries
from marquee.sources.storage import new_scratch_path
from marquee.sources.tables import Tables


def _stage_tables(spark: SparkSession, data_dir: str, *tables: str) -> Deliveries:
    return stage_deliveries(
        new_scratch_path(spark), *map(Tables(spark, data_dir).read, tables)
    )


def _stage_and_require_file(
    spark: SparkSession, data_dir: str, table: str, file_name: str
) -> Deliveries:
    lines = Tables(spark, data_dir).read(table).filter(col("file_name") == file_name)
    staged = stage_deliveries(new_scratch_path(spark), lines)
    return staged.require(file_name, folders=lines.select("folder").distinct())


def load_ratings_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from every headerless, `::`-delimited ratings file."""
    return _stage_and_require_file(
        spark, data_dir, "rating_lines", "ratings.dat"
    ).ratings(["ratings.dat"])


def load_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from every ratings CSV file, resolving columns by header name."""
    return _stage_and_require_file(
        spark, data_dir, "rating_lines", "ratings.csv"
    ).ratings(["ratings.csv"])


def load_movies_dat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from every Latin-1, `::`-delimited catalog file, preserving accents."""
    return _stage_and_require_file(spark, data_dir, "movie_lines", "movies.dat").movies(
        ["movies.dat"]
    )


def load_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows from every catalog CSV file, preserving commas and quotes in titles."""
    return _stage_and_require_file(spark, data_dir, "movie_lines", "movies.csv").movies(
        ["movies.csv"]
    )


def load_delivered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery's ratings as training does, preferring .csv over .dat."""
    return _stage_tables(spark, data_dir, "rating_lines").ratings()


def load_delivered_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery's movies as training does, preferring .csv over .dat."""
    return _stage_tables(spark, data_dir, "movie_lines").movies()


def check_dataset_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's selected files, completeness, and rating, user and movie counts."""
    return check_deliveries(
        _stage_tables(spark, data_dir, "rating_lines", "movie_lines")
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rating events into the history and return the latest rating per user and movie."""
    tables = Tables(spark, data_dir)
    return upkeep.upsert_ratings(
        tables.ratings(), tables.events(), new_scratch_path(spark)
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered movies into the catalog and return every row with its change type."""
    movies = Tables(spark, data_dir).movies()
    updates = load_delivered_movies(spark, data_dir)
    return upkeep.upsert_catalog(movies, updates, new_scratch_path(spark))
