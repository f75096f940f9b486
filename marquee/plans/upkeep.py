"""Incremental jobs that keep stored tables and the saved model up to date between training runs.

Each table job creates its table on the first run and only merges on later runs. All jobs are
idempotent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from marquee.model import FactorModel
from marquee.operators import refit
from marquee.operators.blending import build_lists
from marquee.operators.content import recommend_content
from marquee.operators.enrichment import get_first_matches
from marquee.operators.joins import upsert_by_key
from marquee.operators.lists import LIST_SCHEMA, union_with_source, rank_entries
from marquee.operators.merging import (
    CURRENT_RATINGS_SCHEMA,
    blank_texts_as_null,
    catalog_changes,
    current_ratings,
)
from marquee.plans.publishing import MeasuredLists, measure_lists, write_publication
from marquee.settings import ListSettings
from marquee.sources.models import load_model, save_model
from marquee.sources.published import Publication
from marquee.sources.storage import Scratch, materialize, to_qualified_url
from marquee.sources.tables import SCHEMAS
from marquee.sources.versioned import KeyedTable


def upsert_ratings(history: DataFrame, events: DataFrame, path: str) -> DataFrame:
    """Upsert feed events into the current ratings table and return its rows with their `origin`."""
    table = KeyedTable(
        history.sparkSession, path, CURRENT_RATINGS_SCHEMA, ["user_id", "movie_id"]
    )
    table.start_with(lambda: current_ratings(history))
    table.merge(events, current_ratings)
    origin = when(isnull("event_id"), "history").otherwise("feed")
    return table.read().select(
        "user_id", "movie_id", "rating", "rated_at", origin.alias("origin")
    )


def upsert_catalog(movies: DataFrame, updates: DataFrame, path: str) -> DataFrame:
    """Upsert movie updates into the catalog table and return its rows with their `change_kind`."""
    table = KeyedTable(movies.sparkSession, path, SCHEMAS["movies"], ["movie_id"])
    table.start_with(lambda: blank_texts_as_null(movies))
    changes = materialize(catalog_changes(table.read(), updates))
    table.upsert(changes)
    merged = table.read().join(
        changes.select("movie_id", "change_kind"), "movie_id", "left"
    )
    return merged.fillna({"change_kind": "unchanged"})


def override_cold_users(
    served: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    path: str,
    settings: ListSettings = ListSettings(),
) -> DataFrame:
    """Upsert genre-based lists for cold-start users with a profile into a copy of served lists."""
    table = KeyedTable(served.sparkSession, path, LIST_SCHEMA, ["user_id"])
    table.start_with(lambda: union_with_source(served=rank_entries(served)))
    table.upsert(
        union_with_source(content=recommend_content(ratings, movies, settings))
    )
    return table.read()


def update_details_cache(searches: DataFrame, path: str) -> DataFrame:
    """Add newly successful searches to the details cache. Cached matches are never overwritten."""
    matches = get_first_matches(searches)
    cache = KeyedTable(
        searches.sparkSession, path, matches.schema.toDDL(), ["search_title"]
    )
    cache.upsert(matches.join(cache.read(), "search_title", "left_anti"))
    return cache.read()


def fold_in_users(
    model: FactorModel, history: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Save a copy of the model with new vectors for the feed's users, and return those vectors."""
    new_vectors = materialize(refit.fold_in_users(model, history, events))
    save_model(
        replace(model, users=upsert_by_key(model.bare().users, new_vectors, "user_id")),
        path,
    )
    return new_vectors


def fold_in_movies(
    model: FactorModel, history: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Save a copy of the model with vectors for its missing movies, and return those vectors."""
    new_vectors = materialize(
        refit.fold_in_movies(model, refit.union_ratings(history, events))
    )
    save_model(
        replace(
            model, movies=upsert_by_key(model.bare().movies, new_vectors, "movie_id")
        ),
        path,
    )
    return new_vectors


def warm_start(
    model: FactorModel, history: DataFrame, events: DataFrame, path: str
) -> DataFrame:
    """Save a copy of the model refitted on history and feed events, and return all its vectors."""
    refitted = refit.warm_start(model, refit.union_ratings(history, events))
    save_model(refitted, path)
    return refitted.rows()


def update_and_publish(
    model_path: str,
    history: DataFrame,
    events: DataFrame,
    movies: DataFrame,
    output_dir: str,
    settings: ListSettings = ListSettings(),
) -> MeasuredLists:
    """Update a saved model with new ratings, users and movies, and publish it with rebuilt lists.

    The model at `model_path` is not modified, so `output_dir` must not be its parent directory.
    """
    spark = history.sparkSession
    publication = Publication(spark, output_dir)
    result_scratch = Scratch(spark)
    if to_qualified_url(spark, model_path) == to_qualified_url(
        spark, publication.model_path
    ):
        raise ValueError(
            f"The model is read from {model_path}, so it must be saved elsewhere"
        )
    publication.require_replaceable()
    with Scratch(spark):
        model = refit.catch_up(load_model(spark, model_path), history, events)
        entries = build_lists(
            model, refit.union_ratings(history, events), movies, settings
        )
        lists = measure_lists(result_scratch.store(entries), movies)
        save_model(model, publication.model_path)
    write_publication(publication, lists.entries, movies)
    return lists
