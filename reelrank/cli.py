"""The command line: ``python -m reelrank <command> --settings <file>``.

Each command prints its outcome as JSON and exits with status 1 if the job must not be built upon.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.base import Recommender
from reelrank.plans import (
    compare,
    preprocess,
    promote,
    retrain,
    serve,
    train,
    tune,
    validate,
)
from reelrank.plans.experiment import run_item_item_experiment
from reelrank.plans.families import FAMILIES, HYBRID
from reelrank.plans.holdout import Holdout, evaluate_on_test
from reelrank.plans.refresh import DeliveryStore
from reelrank.plans.tracking import Tracker, new_label, now
from reelrank.session import build_session
from reelrank.settings import BadSettings, Paths, Settings, load_settings
from reelrank.sources import delimited, schemas
from reelrank.sources.keyed import valid_label
from reelrank.sources.scratch import new_scratch_path
from reelrank.streaming import dashboards, evaluation, ratings, responses
from reelrank.streaming.runner import LiveTable, Sink, read_stream


class JobFailed(RuntimeError):
    """A job ran to its end and found that things are not in order."""


def run_preprocess(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Turn the raw files into processed tables and a quality report."""
    return preprocess.preprocess_files(spark, settings)


def run_validate(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Check the processed ratings and the quality report."""
    checks = validate.check_processed(spark, settings)
    _raise_on_failed_checks(validate.failures(checks))
    return [check._asdict() for check in checks]


def run_train(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Train popularity and the factor model, and publish the serving tables."""
    return train.train_and_publish(spark, settings)


def run_smoke(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Preprocess and train on a small sample, away from the published tables."""
    raw = {
        name: preprocess.read_raw(spark, settings.paths, name)
        for name in preprocess.CLEANERS
    }
    folder = args.output or new_scratch_path(spark, "smoke")
    return train.smoke_run(raw, replace(settings, paths=Paths.under(folder))) | {
        "output": folder
    }


def run_tune(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Search one family's settings and register the best model."""
    label = args.label or new_label()
    content = (
        tune.tuned_content(spark, settings, label)
        if args.family == HYBRID.name
        else None
    )
    return tune.tune(
        FAMILIES[args.family], _load_holdout(spark, settings), settings, content, label
    )


def run_compare(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Fit every family with its default settings and compare them."""
    content = tune.processed_content(spark, settings)
    return compare.compare_families(_load_holdout(spark, settings), content, settings)


def run_experiment(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Fit, measure and register the item-to-item model, without touching what is served."""
    return run_item_item_experiment(spark, settings, args.label)


def run_promote(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Make the best model ever trained the champion."""
    return promote.promote_best(Tracker(spark, settings), args.label)


def run_assess(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Measure the champion on the test ratings that tuning never looks at."""
    champion = _load_champion(spark, settings)
    return evaluate_on_test(
        champion, preprocess.read_raw(spark, settings.paths, "ratings")
    )


def run_retrain(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Run or resume the chain from raw files to a champion; the label defaults to the ISO week."""
    states = retrain.retrain(spark, settings, args.label or f"{now():%G-W%V}")
    _raise_on_failed_checks(
        [name for state in states for name in state.get("failed_checks", [])]
    )
    return states


def run_merge(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Merge a delivery into the store, and on request bring the processed tables up to date."""
    files = {"ratings": args.input, "movies": args.movies, "users": args.users}
    raw = {
        name: delimited.read_rows(spark, path, delimited.FILE_SCHEMAS[name])
        for name, path in files.items()
        if path
    }
    store = DeliveryStore(spark, settings.paths)
    store.merge(raw, args.label)
    if args.publish:
        store.publish()
    winners = store.ratings.events.written_under(args.label)
    return {"delivery": args.label, "winning_events": winners.count()}


def run_publish(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Export ranked lists: the live model's to serving, the others to experiment folders."""
    lists = spark.read.schema(schemas.STORED_LISTS).parquet(args.input)
    movies = preprocess.read_processed(spark, settings.paths, "movies")
    return {"stored_rows": serve.publish_lists(lists, movies, settings.paths).count()}


def run_ready(spark: SparkSession, settings: Settings, _: Namespace) -> object:
    """Tell whether the published artifacts suffice to serve."""
    return _load_service(spark, settings).readiness()


def run_serve(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Answer a batch of logged requests, setting the rejected ones aside."""
    service = _load_service(spark, settings)
    log = spark.read.schema(schemas.REQUESTS).parquet(args.input)
    serve.quarantine_rejected_requests(log, settings, f"{args.output}/rejected")
    answers = service.answer_into(log, f"{args.output}/answers")
    return {"served_movies": answers.count()}


def run_stream(spark: SparkSession, settings: Settings, args: Namespace) -> object:
    """Keep a table current from a folder that request logs or rating events arrive in."""
    sink = Sink(args.output or f"{settings.paths.monitoring}/{args.table}", args.every)
    if args.table in RATING_STREAMS:
        start = RATING_STREAMS[args.table]
        stream = read_stream(spark, args.input, schemas.RATINGS)
    else:
        start = REQUEST_STREAMS[args.table]
        log = read_stream(spark, args.input, schemas.REQUESTS)
        stream = dashboards.with_watermark(log, args.horizon)
    return {
        "table": sink.path,
        "rows": start(stream, settings, sink).when_caught_up().count(),
    }


def _make_panel_stream(name: str) -> Callable[[DataFrame, Settings, Sink], LiveTable]:
    return lambda log, _, sink: dashboards.start_panel_stream(name, log, sink)


def _release_year_mix(log: DataFrame, settings: Settings, sink: Sink) -> LiveTable:
    movies = preprocess.read_processed(log.sparkSession, settings.paths, "movies")
    return dashboards.start_year_distribution_stream(log, movies, sink)


def _daily_errors(events: DataFrame, settings: Settings, sink: Sink) -> LiveTable:
    return evaluation.start_daily_errors_stream(
        events, _load_champion(events.sparkSession, settings), sink
    )


REQUEST_STREAMS = {name: _make_panel_stream(name) for name in dashboards.PANELS} | {
    "release_year_mix": _release_year_mix,
    "request_log": lambda log, _, sink: dashboards.land_request_log(log, sink),
    "responses": responses.answer_stream_with_reloads,
}
RATING_STREAMS = {
    "latest_ratings": lambda events, _, sink: ratings.keep_latest_ratings(events, sink),
    "popularity": lambda events, _, sink: ratings.keep_popularity(events, sink),
    "daily_errors": _daily_errors,
}


def _load_service(spark: SparkSession, settings: Settings) -> serve.Service:
    service = serve.load_deployed_service(spark, settings)
    if not (readiness := service.readiness())["is_ready"]:
        raise JobFailed(f"Not ready: {readiness['health_status']}.")
    return service


def _load_champion(spark: SparkSession, settings: Settings) -> Recommender:
    champion = serve.load_deployed_service(spark, settings).champion
    if champion is None:
        raise JobFailed("There is no champion to evaluate.")
    return champion


def _load_holdout(spark: SparkSession, settings: Settings) -> Holdout:
    return Holdout(preprocess.read_raw(spark, settings.paths, "ratings"), settings.seed)


def _raise_on_failed_checks(failed_checks: list[str]) -> None:
    if failed_checks:
        raise JobFailed(
            f"The processed data failed these checks: {', '.join(failed_checks)}."
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Film recommendations on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.add_argument(
            "--settings", help="a TOML or YAML file; defaults apply without one"
        )
        options.set_defaults(run=run, sample_fraction=None)
        return options

    for run in (run_preprocess, run_train):
        command(run).add_argument(
            "--sample-fraction", type=float, help="share of ratings to keep"
        )
    for run in (run_validate, run_compare, run_assess, run_ready):
        command(run)
    command(run_smoke).add_argument("--output", help="folder for the trial's tables")

    tuning = command(run_tune)
    tuning.add_argument("family", choices=FAMILIES)
    for options in (tuning, *map(command, (run_experiment, run_promote, run_retrain))):
        options.add_argument(
            "--label", type=valid_label, help="names the job; repeat it to resume"
        )

    merging = command(run_merge)
    merging.add_argument("input", help="a rating file, or a folder of them")
    merging.add_argument(
        "--label", type=valid_label, required=True, help="names the delivery"
    )
    merging.add_argument(
        "--movies", help="catalogue rows that replace those with the same ids"
    )
    merging.add_argument(
        "--users", help="profiles that replace those with the same ids"
    )
    merging.add_argument(
        "--publish", action="store_true", help="replace the processed tables too"
    )
    command(run_publish).add_argument(
        "input", help="a Parquet table of lists by model_name"
    )

    serving = command(run_serve)
    serving.add_argument("input", help="a Parquet table of requests")
    serving.add_argument(
        "--output", required=True, help="folder for answers and rejected requests"
    )

    streaming = command(run_stream)
    streaming.add_argument("table", choices=[*REQUEST_STREAMS, *RATING_STREAMS])
    streaming.add_argument("input", help="the folder that Parquet files arrive in")
    streaming.add_argument(
        "--output", help="the table's folder, by default under monitoring"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    streaming.add_argument(
        "--horizon", help="ignore requests later than this, to bound the state"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
        if args.sample_fraction is not None:
            settings = settings.sampling(args.sample_fraction)
        outcome = args.run(build_session(settings.spark), settings, args)
    except (
        BadSettings,
        FileNotFoundError,
        JobFailed,
        promote.NothingToPromote,
    ) as error:
        print(f"reelrank: {error}", file=sys.stderr)
        return 1
    print(json.dumps(outcome, indent=2))
    return 0
