"""Batch queries that build the lookup service's tables and API responses."""

from pyspark.sql import DataFrame, SparkSession

from marquee.functions.sets import genre_list
from marquee.operators import answers, enrichment
from marquee.operators.merging import blank_texts_as_null
from marquee.plans.serving import ServingTables
from marquee.plans.upkeep import update_details_cache
from marquee.sources.published import Publication
from marquee.sources.storage import new_scratch_path
from marquee.sources.tables import Tables


def export_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as a single pipe-delimited file and read it back."""
    publication = Publication(spark, new_scratch_path(spark))
    publication.write_catalog(Tables(spark, data_dir).movies())
    genres = genre_list("genres").alias("genre_list")
    return blank_texts_as_null(publication.read_catalog()).select(
        "movie_id", "title", genres
    )


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files, load them into the serving tables and return each user's full list."""
    tables = Tables(spark, data_dir)
    base_path = new_scratch_path(spark)
    publication = Publication(spark, f"{base_path}/published")
    publication.write_lists(tables.served())
    publication.write_catalog(tables.movies())
    serving = ServingTables(spark, f"{base_path}/serving")
    serving.load(publication)
    return serving.lists()


def answer_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendation responses with titles, genres, posters and details, or not-found."""
    tables = Tables(spark, data_dir)
    requests = answers.filter_by_route(tables.read("api_requests"), "recommend")
    matches = enrichment.get_first_matches(tables.read("title_searches"))
    responses = answers.build_detailed_list_responses(
        requests, tables.served(), tables.movies(), matches
    )
    return responses.drop("score")


def lookup_recs_catalog_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recommendation responses, filtering to catalog movies before applying the limit."""
    tables = Tables(spark, data_dir)
    requests = answers.filter_by_route(tables.read("api_requests"), "recommend")
    return answers.build_catalog_only_responses(
        requests, tables.served(), tables.movies()
    )


def answer_movie_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build movie responses with title, genres, poster and details, or not-found."""
    tables = Tables(spark, data_dir)
    requests = answers.filter_by_route(tables.read("api_requests"), "movie")
    matches = enrichment.get_first_matches(tables.read("title_searches"))
    return answers.build_movie_responses(requests, tables.movies(), matches)


def serving_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health check counts: users with recommendations and movies loaded."""
    tables = Tables(spark, data_dir)
    return answers.serving_counts(tables.served(), tables.movies())


def catalog_title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's search title, display title, year and primary genre."""
    return enrichment.extract_title_features(Tables(spark, data_dir).movies())


def enrich_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each movie with its poster, overview, release date and vote from the details cache."""
    tables = Tables(spark, data_dir)
    matches = update_details_cache(
        tables.read("title_searches"), new_scratch_path(spark)
    )
    return enrichment.enrich_movies(tables.movies(), matches)


def metadata_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles still missing metadata so that their searches can be retried."""
    tables = Tables(spark, data_dir)
    return enrichment.build_retry_queue(
        tables.movies(), tables.read("title_searches"), tables.served()
    )
