"""Command-line interface: ``python -m shoptrail <job> ...``.

The exit status is 0 on success, 1 if the job fails and 2 if its arguments are invalid.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.cli import batch, live, lookups
from shoptrail.cli.commands import OPTIONS, setting
from shoptrail.session import build_session
from shoptrail.sinks.text import print_rows

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Analytics jobs on an online shop's logs."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="NAME=VALUE Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in (*batch.commands, *live.commands, *lookups.commands):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        subparser.set_defaults(run=command.run)
        for option in command.options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        result = args.run(spark or build_session(settings=dict(args.conf)), args)
        if result is not None:
            print_rows(result)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
