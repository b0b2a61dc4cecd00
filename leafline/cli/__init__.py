"""The ``leafline`` command-line interface."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from leafline.cli.arguments import build_parser
from leafline.cli.commands import Commands
from leafline.session import session_builder
from leafline.settings import Settings


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code. Results are written to stdout and logs to stderr."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    try:
        settings = Settings.load(options.pop("config"))
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("leafline").setLevel(settings.log_level.upper())

    command = options.pop("command")
    return (
        command(Commands(spark or session_builder().getOrCreate(), settings), **options)
        or 0
    )
