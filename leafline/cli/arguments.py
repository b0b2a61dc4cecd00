"""CLI argument definitions. Each subcommand's arguments are passed by keyword to its ``Commands`` method."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import datetime
from functools import partial

from leafline.cli.commands import Commands
from leafline.models.calibration import DEFAULT_MIN_ACCURACY
from leafline.operators.predictions import ALL_CLASSES
from leafline.operators.stability import DEFAULT_STABLE_SECONDS
from leafline.plans.views import VIEWS
from leafline.schemas import CLOSED_STATUSES, REVIEWED
from leafline.streaming.monitors import MONITORS
from leafline.streaming.polling import DEFAULT_POLL_SECONDS
from leafline.streaming.scheduled import DEFAULT_INTERVAL_SECONDS

CommandRegistrar = Callable[[Callable], ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "leafline",
        description="Plant image triage, review and prediction analytics on Spark.",
    )
    parser.add_argument(
        "--config", metavar="FILE", help="settings in TOML (default: $LEAFLINE_CONFIG)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(method: Callable) -> ArgumentParser:
        help_text = inspect.getdoc(method)
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=method)
        return subparser

    for add_group in (_add_ingestion, _add_analysis, _add_review, _add_upkeep):
        add_group(add_command)
    return parser


def _add_ingestion(add_command: CommandRegistrar) -> None:
    init = add_command(Commands.init)
    init.add_argument(
        "--history",
        metavar="DIR",
        help="also load the five <table>.parquet in this folder",
    )

    add_command(Commands.predict).add_argument(
        "paths", nargs="+", metavar="PATH", help="below the root, or in full"
    )

    run = add_command(Commands.run)
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--input-dir",
        metavar="DIR",
        help="below the storage root, or in full (default: the inbox)",
    )
    source_group.add_argument(
        "--paths", nargs="+", metavar="PATH", help="these files, in this order"
    )
    source_group.add_argument(
        "--manifest", metavar="PARQUET", help="a table of ordinal and path"
    )
    run.add_argument(
        "--archive", action="store_true", help="keep a copy of each moved file"
    )
    run.add_argument(
        "--follow-links",
        action="store_true",
        help="score the files that symbolic links lead to",
    )
    run.add_argument(
        "--run-id", help="name the run, or finish the stopped run of this name"
    )

    watch = add_command(Commands.watch)
    watch.add_argument(
        "--stable-seconds", type=_positive, default=DEFAULT_STABLE_SECONDS
    )
    watch.add_argument("--poll-seconds", type=_positive, default=DEFAULT_POLL_SECONDS)

    schedule = add_command(Commands.schedule)
    schedule.add_argument("job", choices=["inbox", "report"])
    schedule.add_argument(
        "--interval-seconds", type=_positive, default=DEFAULT_INTERVAL_SECONDS
    )
    schedule.add_argument(
        "--run-once", action="store_true", help="do one cycle now and stop"
    )

    arrivals = add_command(Commands.ingest_arrivals)
    arrivals.add_argument(
        "data_dir", metavar="DIR", help="the folder with storage_entries.parquet"
    )
    arrivals.add_argument(
        "--interval-seconds",
        type=partial(_positive, kind=int),
        default=DEFAULT_INTERVAL_SECONDS,
    )
    arrivals.add_argument(
        "--run-once",
        action="store_true",
        help="record what has arrived so far and stop",
    )

    add_command(Commands.ingest_outputs).add_argument("location", metavar="PARQUET")
    add_command(Commands.merge_history).add_argument("location", metavar="DIR")


def _add_analysis(add_command: CommandRegistrar) -> None:
    add_command(Commands.report).add_argument(
        "--run-id", help="default: the newest run"
    )
    add_command(Commands.report_all)

    show = add_command(Commands.show)
    show.add_argument(
        "view", choices=sorted(VIEWS), metavar="VIEW", help=", ".join(VIEWS)
    )
    show.add_argument("--run-id", help="look at one run only")

    search = add_command(Commands.search)
    search.add_argument(
        "text", nargs="?", default="", help="a regular expression; case is ignored"
    )
    search.add_argument("--class", dest="predicted_class", default=ALL_CLASSES)
    search.add_argument("--min-confidence", type=float, default=0.0)

    sql = add_command(Commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "parameters",
        nargs="*",
        type=_json_or_text,
        metavar="VALUE",
        help="one for each ?",
    )

    advise = add_command(Commands.advise_thresholds)
    advise.add_argument("--least-accuracy", type=float, default=DEFAULT_MIN_ACCURACY)

    monitor = add_command(Commands.monitor)
    monitor.add_argument("table", choices=list(MONITORS))
    monitor.add_argument(
        "data_dir", metavar="DIR", help="the folder with its sources as <table>.parquet"
    )
    monitor.add_argument(
        "--interval-seconds", type=_positive, help="default: catch up once and stop"
    )

    uploads = add_command(Commands.uploads)
    uploads.add_argument(
        "view",
        choices=["events", "settled", "pending", "overturned", "ignored_uploads"],
    )

    evaluate = add_command(Commands.evaluate_models)
    evaluate.add_argument("location", metavar="PARQUET")

    for subparser in (
        show,
        search,
        sql,
        advise,
        monitor,
        uploads,
        evaluate,
        add_command(Commands.audit_predictions),
    ):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        subparser.add_argument(
            "--csv", metavar="DIR", help="export all rows here instead of printing some"
        )


def _add_review(add_command: CommandRegistrar) -> None:
    add_command(Commands.export_sheet).add_argument("destination", metavar="DIR")
    add_command(Commands.import_sheet).add_argument(
        "sheet", metavar="CSV", help="a file or a folder of files"
    )
    decide = add_command(Commands.decide)
    decide.add_argument("review_id", type=int)
    decide.add_argument("label")
    decide.add_argument("--status", choices=CLOSED_STATUSES, default=REVIEWED)
    add_command(Commands.backfill_flags)
    add_command(Commands.file_corrections).add_argument(
        "--corrected-dir", metavar="DIR", help="default: the setting"
    )
    train = add_command(Commands.train)
    train.add_argument("package_dir", metavar="DIR")
    train.add_argument("--model-version", required=True)


def _add_upkeep(add_command: CommandRegistrar) -> None:
    purge = add_command(Commands.purge_runs)
    purge.add_argument(
        "--before",
        required=True,
        type=datetime.fromisoformat,
        help="ISO-8601, in UTC by default",
    )
    add_command(Commands.purge_failed_files)
    add_command(Commands.compact)
    add_command(Commands.unused_folders)


def _positive(text: str, kind: type = float) -> float:
    if not kind(text) > 0:
        raise ArgumentTypeError(f"{text} is not above 0")
    return kind(text)


def _json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text
