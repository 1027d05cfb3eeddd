"""The command line: each command runs one job on a store."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from hourahead.model.progress import (
    COMBINING_RULES,
    SERIES_RECIPE,
    SHARED_RECIPE,
    Recipe,
)
from hourahead.operators.joins import build_time_filter
from hourahead.plans import evaluation, forecasting, ingest, ranges, setup, training
from hourahead.plans.database_sync import sync_database
from hourahead.plans.deployment import deploy_model, load_model
from hourahead.session import get_session
from hourahead.settings import DEFAULT_VERSION, RANGE_COVERAGE_PCT, SCORING_WAIT_MINUTES
from hourahead.sources import schemas
from hourahead.sources.database import Database
from hourahead.sources.filesystem import FileSystem
from hourahead.sources.store import Store
from hourahead.sources.text_files import read_lines


def _setup(store: Store, args: argparse.Namespace) -> None:
    """Create the core tables where absent and show how many rows each holds."""
    if args.adopt:
        offered = FileSystem(store.spark, args.adopt).names_in(args.adopt)
        known = [
            table
            for name, table in schemas.BY_NAME.items()
            if f"{name}.parquet" in offered
        ]
        setup.register_external_tables(store, args.adopt, known)
    setup.create_tables(store)
    setup.audit_tables(store).show()


def _load_exports(store: Store, args: argparse.Namespace) -> None:
    """Load a folder of market exports."""
    lines = read_lines(store.spark, args.folder)
    if args.merge:
        ingest.merge_exports(store, lines, args.at)
    else:
        ingest.load_exports(store, lines)


def _load_archive(store: Store, args: argparse.Namespace) -> None:
    """Load a folder of JSON Lines history for training."""
    ingest.load_archive(store, read_lines(store.spark, args.folder))


def _merge_readings(store: Store, args: argparse.Namespace) -> None:
    """Merge a Parquet feed of deliveries into the readings."""
    feed = store.spark.read.schema(schemas.READING_FEED.ddl).parquet(args.feed)
    ingest.merge_deliveries(store, feed)


def _merge_forecasts(store: Store, args: argparse.Namespace) -> None:
    """Merge a Parquet feed of forecast writes into the predictions."""
    feed = store.spark.read.schema(schemas.FORECAST_FEED.ddl).parquet(args.feed)
    ingest.merge_writes(store, feed)


def _train(store: Store, args: argparse.Namespace) -> None:
    """Train a network on the loaded archive and promote it if it beats the incumbent."""
    records = store[schemas.ARCHIVE_RECORDS].read()
    recipe = _recipe_from_args(args)
    training.train_and_promote(store, records, args.at, args.version, recipe).show(
        args.epochs
    )
    training.refresh_registry(store, records)


def _train_series(store: Store, args: argparse.Namespace) -> None:
    """Train a network for each series of the loaded archive."""
    records = store[schemas.ARCHIVE_RECORDS].read()
    training.train_series_models(
        store, records, args.at, _recipe_from_args(args)
    ).show()


def _search_sizes(store: Store, args: argparse.Namespace) -> None:
    """Train networks of several sizes on the loaded archive and register them as inactive."""
    records = store[schemas.ARCHIVE_RECORDS].read()
    training.search_model_sizes(
        store, records, args.at, recipe=_recipe_from_args(args)
    ).show()


def _deploy(store: Store, args: argparse.Namespace) -> None:
    """Let a version serve with given weights and the scalers that they were trained under."""
    read = store.spark.read.parquet
    deploy_model(store, args.version, read(args.weights), read(args.scalers))


def _backfill(store: Store, args: argparse.Namespace) -> None:
    """Forecast every past reading and score the forecasts."""
    model = load_model(store, args.version)
    forecasting.backfill_and_score(store, args.at, model, args.only_missing)


def _forecast(store: Store, args: argparse.Namespace) -> None:
    """Forecast the next hour and score what is ready, or catch up on the runs since a time."""
    if args.since:
        times = forecasting.run_times(args.since, args.at)
        forecasting.catch_up(store, times, args.version, args.max_age)
    else:
        forecasting.run_live(
            store, args.at, load_model(store, args.version), max_age=args.max_age
        )


def _cycle(store: Store, args: argparse.Namespace) -> None:
    """Do the whole hourly run: backfill, next-hour forecast and scoring."""
    forecasting.run_cycle(store, args.at, args.version)


def _calibrate(store: Store, args: argparse.Namespace) -> None:
    """Size each series' expected range from the model's errors on it."""
    ranges.calibrate_ranges(
        store, args.at, load_model(store, args.version), args.coverage
    ).show()


def _forecast_ranges(store: Store, args: argparse.Namespace) -> None:
    """Forecast the next hour of every calibrated series, with its lower and upper bound."""
    ranges.issue_forecasts_with_ranges(
        store, args.at, load_model(store, args.version)
    ).show()


def _complete_hours(store: Store, args: argparse.Namespace) -> None:
    """Write an hourly history in which the model has estimated the hours without readings."""
    forecasting.complete_history(store, args.at, args.version).groupBy(
        "status"
    ).count().show()


def _score(store: Store, args: argparse.Namespace) -> None:
    """Score the stored forecasts whose actual has arrived."""
    evaluation.score_ready(
        store, args.at, args.version, args.horizon, args.wait_minutes
    )


def _evaluate(store: Store, args: argparse.Namespace) -> None:
    """Store error summaries for each series' latest forecast, or for every week."""
    if args.weekly:
        evaluation.evaluate_weeks(store, args.at).show()
    else:
        evaluation.evaluate_latest(store, args.at, args.version).show()


def _publish(store: Store, args: argparse.Namespace) -> None:
    """Upsert forecasts and their scores into a relational database."""
    forecasts = store[schemas.PREDICTIONS].read(build_time_filter(args.since))
    sync_database(Database(store.spark, args.url), forecasts, args.at)


def _compact(store: Store, args: argparse.Namespace) -> None:
    """Fold a table's layers into its months and list the paths that it no longer uses."""
    print(*store[schemas.BY_NAME[args.table]].compact(), sep="\n")


def _recipe_from_args(args: argparse.Namespace) -> Recipe:
    return Recipe(epochs=args.epochs, combine=args.combine, shard_size=args.shard_size)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hourahead", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job, versioned: bool = False) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job, at=datetime.now(UTC))
        options.add_argument("store", help="the store's folder")
        options.add_argument(
            "--at", type=_instant, help="run time in ISO 8601 (default: now)"
        )
        if versioned:
            options.add_argument(
                "--version", default=DEFAULT_VERSION, help="model version"
            )
        return options

    command(_setup).add_argument(
        "--adopt", help="folder of <table>.parquet data to start from"
    )
    exports = command(_load_exports)
    exports.add_argument(
        "--merge", action="store_true", help="also merge them into the readings"
    )
    for loader in (exports, command(_load_archive)):
        loader.add_argument(
            "folder", help="files named <series_id>_<file_id>.<extension>"
        )
    for job in (_merge_readings, _merge_forecasts):
        command(job).add_argument("feed", help="Parquet file or folder")
    trainers = (
        command(_train, versioned=True),
        command(_train_series),
        command(_search_sizes),
    )
    for trainer, recipe in zip(trainers, (SHARED_RECIPE, SERIES_RECIPE, SHARED_RECIPE)):
        trainer.add_argument("--epochs", type=int, default=recipe.epochs)
        trainer.add_argument(
            "--combine", choices=COMBINING_RULES, default=recipe.combine
        )
        trainer.add_argument("--shard-size", type=int, default=recipe.shard_size)
    deploy = command(_deploy, versioned=True)
    deploy.add_argument(
        "weights", help="Parquet checkpoint; for version 'own', one per series"
    )
    deploy.add_argument(
        "scalers", help="Parquet rows of series_id, data_min and data_max"
    )
    backfill = command(_backfill, versioned=True)
    backfill.add_argument(
        "--only-missing", action="store_true", help="keep issued forecasts"
    )
    forecast = command(_forecast, versioned=True)
    forecast.add_argument(
        "--since", type=_instant, help="do all hourly runs from this time on"
    )
    forecast.add_argument(
        "--max-age", type=_hours, help="skip series silent for so many hours"
    )
    command(_cycle, versioned=True)
    calibrate = command(_calibrate, versioned=True)
    calibrate.add_argument(
        "--coverage", type=int, default=RANGE_COVERAGE_PCT, help="in percent"
    )
    command(_forecast_ranges, versioned=True)
    command(_complete_hours, versioned=True)
    score = command(_score)
    score.add_argument("--version", help="model version (default: all)")
    score.add_argument("--horizon", type=int, help="hours ahead (default: all)")
    score.add_argument("--wait-minutes", type=int, default=SCORING_WAIT_MINUTES)
    command(_evaluate, versioned=True).add_argument("--weekly", action="store_true")
    publish = command(_publish)
    publish.add_argument("url", help="JDBC URL")
    publish.add_argument(
        "--since", type=_instant, help="earliest target time to publish"
    )
    command(_compact).add_argument("table", choices=schemas.BY_NAME, metavar="table")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourahead").setLevel(logging.INFO)
    args.job(Store(get_session(), args.store), args)
