"""End-to-end pipelines, from raw input to loaded serving tables and API responses."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.enrichment import get_first_matches
from marquee.plans.loading import load_dataset, load_deliveries
from marquee.plans.serving import ServingTables
from marquee.plans.training import train_and_publish
from marquee.settings import AlsSettings, ListSettings
from marquee.sources.deliveries import Deliveries
from marquee.sources.published import Publication
from marquee.sources.staging import stage_deliveries
from marquee.sources.tables import Tables
from marquee.sources.text_files import TextFormat

log = logging.getLogger(__name__)


def run_pipeline(
    source: Tables,
    workspace: str,
    als: AlsSettings = AlsSettings(),
    lists: ListSettings = ListSettings(),
    grid: Sequence[AlsSettings] = (),
    skip_staging: bool = False,
    skip_training: bool = False,
) -> ServingTables:
    """Stage the source's raw line tables, train on all complete deliveries, and load the lists.

    The stages write `deliveries`, `published` and `serving` in the workspace, and each reads only
    the previous stage's output. A failure stops the run, and a restart can skip completed stages.
    """
    spark = source.spark
    deliveries_dir = f"{workspace}/deliveries"
    publication = _get_or_create_publication(spark, workspace, skip_training)
    if not skip_staging:
        log.info("Staging deliveries in %s", deliveries_dir)
        stage_deliveries(
            deliveries_dir, source.read("rating_lines"), source.read("movie_lines")
        )
    if not skip_training:
        ratings, movies = load_deliveries(Deliveries.below(spark, deliveries_dir))
        train_and_publish(ratings, movies, publication.folder, als, lists, grid)
    return _load_serving_tables(publication, workspace)


def train_and_answer(
    dataset_dir: str,
    logs: Tables,
    workspace: str,
    als: AlsSettings = AlsSettings(),
    lists: ListSettings = ListSettings(),
    grid: Sequence[AlsSettings] = (),
    text_format: TextFormat = TextFormat(),
    skip_training: bool = False,
) -> DataFrame:
    """Train on a dataset directory, load the published output, and build all API responses from it.

    `logs` holds the requests and the title searches that provide movie details. The stages write
    `published` and `serving` in the workspace, and a failure stops the run.
    """
    publication = _get_or_create_publication(logs.spark, workspace, skip_training)
    requests = logs.read("api_requests")
    matches = get_first_matches(logs.read("title_searches"))
    if not skip_training:
        ratings, movies = load_dataset(logs.spark, dataset_dir, text_format)
        train_and_publish(ratings, movies, publication.folder, als, lists, grid)
    return _load_serving_tables(publication, workspace).answers(requests, matches)


def _get_or_create_publication(
    spark: SparkSession, workspace: str, skip_training: bool
) -> Publication:
    publication = Publication(spark, f"{workspace}/published")
    if skip_training and not publication.has_lists():
        raise FileNotFoundError(
            f"Cannot skip training: no lists in {publication.lists_path}"
        )
    return publication


def _load_serving_tables(publication: Publication, workspace: str) -> ServingTables:
    tables = ServingTables(publication.spark, f"{workspace}/serving")
    tables.load(publication)
    return tables
