"""Command-line interface: `python -m marquee COMMAND --help`. Exits non-zero on failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marquee.model import FactorModel
from marquee.operators import answers
from marquee.operators.enrichment import get_first_matches
from marquee.plans import upkeep
from marquee.plans.end_to_end import run_pipeline, train_and_answer
from marquee.plans.loading import check_deliveries, load_dataset
from marquee.plans.publishing import publish_lists, publish_trial
from marquee.plans.serving import ServingTables
from marquee.plans.training import train_and_publish
from marquee.queries import (
    evaluating,
    live,
    loading,
    modelling,
    profiling,
    recommending,
    runs,
    serving,
)
from marquee.session import create_spark_session
from marquee.settings import TUNING_GRID, AlsSettings, ListSettings
from marquee.sources.deliveries import Deliveries
from marquee.sources.models import load_model
from marquee.sources.published import Publication
from marquee.sources.tables import Tables
from marquee.sources.text_files import TextFormat
from marquee.streaming.wiring import STREAMING_JOBS

log = logging.getLogger("marquee")

QUERIES = {
    name: function
    for module in (
        runs,
        loading,
        profiling,
        modelling,
        recommending,
        evaluating,
        serving,
        live,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
MODEL_UPDATES = {
    "users": upkeep.fold_in_users,
    "movies": upkeep.fold_in_movies,
    "all": upkeep.warm_start,
}


def _build_als_settings(args: argparse.Namespace) -> AlsSettings:
    return AlsSettings(args.rank, args.reg_param, args.max_iter, args.seed)


def _build_param_grid(args: argparse.Namespace) -> list[AlsSettings]:
    return (
        [replace(settings, seed=args.seed) for settings in TUNING_GRID]
        if args.tune
        else []
    )


def _build_list_settings(args: argparse.Namespace) -> ListSettings:
    return ListSettings(args.top_n, args.hybrid, args.alpha, args.overfetch)


def _build_text_format(args: argparse.Namespace) -> TextFormat:
    return TextFormat(args.separator, args.encoding)


def _model(spark: SparkSession, args: argparse.Namespace) -> FactorModel:
    return (
        load_model(spark, args.model)
        if args.model
        else Tables(spark, args.data).model()
    )


def _print_json_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str, ensure_ascii=False))


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit or tune a model, evaluate it, and publish it with recommendations for all users."""
    settings = (
        _build_als_settings(args),
        _build_list_settings(args),
        _build_param_grid(args),
        args.portable_split,
    )
    dataset = load_dataset(spark, args.data, _build_text_format(args))
    _print_json_rows(train_and_publish(*dataset, args.output, *settings).report())


def _republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish new recommendations from a saved model without retraining."""
    settings = _build_list_settings(args)
    dataset = load_dataset(spark, args.data, _build_text_format(args))
    publish_lists(_model(spark, args), *dataset, args.output, settings)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a saved model with rating events, new users and new movies, then republish."""
    tables = Tables(spark, args.data)
    inputs = tables.ratings(), tables.events(), tables.movies()
    result = upkeep.update_and_publish(
        args.model, *inputs, args.output, _build_list_settings(args)
    )
    print(
        json.dumps({"coverage_pct": result.coverage_pct, "diversity": result.diversity})
    )


def _start_trial(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start an A/B test of a model against the served recommendations and write both arms."""
    tables = Tables(spark, args.data)
    model = _model(spark, args)
    trial_recs = publish_trial(tables, model, args.output, args.seed, args.share).read()
    _print_json_rows(trial_recs.filter("rank = 1").groupBy("arm").count())


def _train_and_answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, load the lookup tables, and serve all recommendation and movie requests from them."""
    log_tables = Tables(spark, args.logs or args.data)
    settings = (
        _build_als_settings(args),
        _build_list_settings(args),
        _build_param_grid(args),
        _build_text_format(args),
    )
    responses = train_and_answer(
        args.data, log_tables, args.workspace, *settings, args.skip_training
    )
    responses.write.parquet(args.output)


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Serve all recommendation and movie requests from existing lookup tables."""
    log_tables = Tables(spark, args.logs)
    inputs = log_tables.read("api_requests"), get_first_matches(
        log_tables.read("title_searches")
    )
    ServingTables(spark, args.tables).answers(*inputs).write.parquet(args.output)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage raw input lines as files, train on them, and load the lookup tables."""
    tables = run_pipeline(
        Tables(spark, args.data),
        args.workspace,
        _build_als_settings(args),
        _build_list_settings(args),
        _build_param_grid(args),
        args.skip_staging,
        args.skip_training,
    )
    _print_json_rows(tables.counts())


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show which files of each delivery would be read, and how many ratings load."""
    deliveries = Deliveries.below(spark, args.deliveries, _build_text_format(args))
    _print_json_rows(check_deliveries(deliveries).orderBy("folder"))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load published files into the lookup tables."""
    tables = ServingTables(spark, args.tables)
    tables.load(Publication(spark, args.published), refresh=not args.once)
    _print_json_rows(tables.counts())


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a user's recommendations, a movie, or by default the lookup table counts."""
    tables = ServingTables(spark, args.tables)
    matches = (
        get_first_matches(Tables(spark, args.logs).read("title_searches"))
        if args.logs
        else None
    )
    if args.user is not None:
        result = tables.list_of(args.user, args.limit, matches)
    elif args.movie is not None:
        result = tables.movie(args.movie, matches)
    else:
        result = tables.counts()
    if result.isEmpty():
        raise LookupError("Not found")
    _print_json_rows(result)


def _update_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save a copy of a model with updated vectors for the feed's users, new movies, or all."""
    tables = Tables(spark, args.data)
    model = _model(spark, args)
    updated_factors = MODEL_UPDATES[args.vectors](
        model, tables.ratings(), tables.events(), args.output
    )
    log.info(
        "Solved %d vectors and saved the model to %s",
        updated_factors.count(),
        args.output,
    )


def _merge_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert rating events into a table of current ratings."""
    tables = Tables(spark, args.data)
    current_ratings = upkeep.upsert_ratings(
        tables.ratings(), tables.events(), args.table
    )
    _print_json_rows(current_ratings.groupBy("origin").count())


def _merge_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert delivered catalog files into a catalog table."""
    incoming_movies = Deliveries.below(
        spark, args.deliveries, _build_text_format(args)
    ).movies()
    catalog = upkeep.upsert_catalog(
        Tables(spark, args.data).movies(), incoming_movies, args.table
    )
    _print_json_rows(catalog.groupBy("change_kind").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job, streams = STREAMING_JOBS[args.job](Tables(spark, args.data), args.folder)
    job.start(*streams, every=args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, and write its result as Parquet or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _add_als_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--rank", type=int, default=AlsSettings.rank, help="length of the vectors"
    )
    parser.add_argument(
        "--max-iter", type=int, default=AlsSettings.max_iter, help="iterations"
    )
    parser.add_argument("--reg-param", type=float, default=AlsSettings.reg_param)
    parser.add_argument(
        "--tune", action="store_true", help="pick those three by cross-validation"
    )
    parser.add_argument(
        "--seed", type=int, default=AlsSettings.seed, help="for split and fit"
    )


def _add_list_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--top-n", type=int, default=ListSettings.length, help="list length"
    )
    parser.add_argument("--hybrid", action="store_true", help="re-rank by genre match")
    parser.add_argument(
        "--alpha",
        type=float,
        default=ListSettings.alpha,
        help="weight of the prediction, 0 to 1",
    )
    parser.add_argument("--overfetch", type=int, help="candidates per list entry")


def _add_text_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--separator", help="of text files; by default ',' in .csv, '::' in .dat"
    )
    parser.add_argument(
        "--encoding", help="by default UTF-8 for .csv, ISO-8859-1 for .dat"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "marquee", description="Film recommendations on Spark"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    dataset_help = "ratings and movies, as Parquet, .csv or .dat"
    tables_help = "the input tables"
    published_help = "user_recs, movies and als_model"
    deliveries_help = "one subfolder per delivery"
    model_help = "a saved model; by default the factor tables in --data"

    subparser = add_command("train", _train, data=dataset_help, output=published_help)
    subparser.add_argument(
        "--portable-split", action="store_true", help="split without the seed"
    )
    _add_text_options(subparser)
    _add_als_options(subparser)
    _add_list_options(subparser)

    subparser = add_command(
        "republish", _republish, data=dataset_help, output=published_help
    )
    subparser.add_argument("--model", metavar="FOLDER", help=model_help)
    _add_text_options(subparser)
    _add_list_options(subparser)

    subparser = add_command(
        "update",
        _update,
        data=tables_help,
        model="a saved model",
        output=published_help,
    )
    _add_list_options(subparser)

    subparser = add_command(
        "start-trial", _start_trial, data=tables_help, output="the arms and their lists"
    )
    subparser.add_argument("--model", metavar="FOLDER", help=model_help)
    subparser.add_argument(
        "--seed", type=int, default=42, help="take a new one for each trial"
    )
    subparser.add_argument(
        "--share", type=int, default=50, help="percent who get the model's lists"
    )

    logs_help = "api_requests and title_searches"
    responses_help = "a new folder for the answers"
    path_options = {
        "data": dataset_help,
        "workspace": "where the stages write",
        "output": responses_help,
    }
    subparser = add_command("train-and-answer", _train_and_answer, **path_options)
    subparser.add_argument(
        "--logs", metavar="FOLDER", help=f"{logs_help}; by default in --data"
    )
    subparser.add_argument("--skip-training", action="store_true")
    _add_text_options(subparser)
    _add_als_options(subparser)
    _add_list_options(subparser)

    add_command(
        "answer",
        _answer,
        tables="the lookup tables",
        logs=logs_help,
        output=responses_help,
    )

    subparser = add_command(
        "run", _run, data=tables_help, workspace="where the stages write"
    )
    subparser.add_argument("--skip-staging", action="store_true")
    subparser.add_argument("--skip-training", action="store_true")
    _add_als_options(subparser)
    _add_list_options(subparser)

    _add_text_options(add_command("check", _check, deliveries=deliveries_help))

    subparser = add_command(
        "load", _load, published=published_help, tables="the lookup tables"
    )
    subparser.add_argument(
        "--once", action="store_true", help="leave filled tables alone"
    )

    subparser = add_command("lookup", _lookup, tables="the lookup tables")
    subparser.add_argument(
        "--logs", metavar="FOLDER", help="title_searches, to show details too"
    )
    key_group = subparser.add_mutually_exclusive_group()
    key_group.add_argument("--user", type=int)
    key_group.add_argument("--movie", type=int)
    subparser.add_argument(
        "--limit",
        type=int,
        default=ListSettings.length,
        help=f"1 to {answers.MAX_LIMIT}",
    )

    subparser = add_command(
        "update-model", _update_model, data=tables_help, output="the new model"
    )
    subparser.add_argument("vectors", choices=MODEL_UPDATES)
    subparser.add_argument("--model", metavar="FOLDER", help=model_help)

    target_help = "the table to merge into"
    add_command("merge-ratings", _merge_ratings, data=tables_help, table=target_help)
    path_options = {
        "data": tables_help,
        "deliveries": deliveries_help,
        "table": target_help,
    }
    _add_text_options(add_command("merge-catalog", _merge_catalog, **path_options))

    subparser = add_command(
        "stream", _stream, data=tables_help, folder="the job's checkpoint and tables"
    )
    subparser.add_argument("job", choices=STREAMING_JOBS)
    subparser.add_argument(
        "--every", help="such as '1 minute'; by default stop when caught up"
    )

    subparser = add_command("query", _query, data=tables_help)
    subparser.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    subparser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark_conf = dict(entry.split("=", 1) for entry in args.conf)
        args.action(create_spark_session(args.master, spark_conf), args)
    except Exception:
        log.exception("The command failed")
        return 1
    return 0
