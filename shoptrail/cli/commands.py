"""Command registry and shared CLI option definitions."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoptrail.plans.abuse import DAILY_LIMIT
from shoptrail.queries.catalog import QUERIES
from shoptrail.sources.conditions import Condition
from shoptrail.sources.topics import DEFAULT_START
from shoptrail.streaming.blacklists import COUNTER_LIMIT
from shoptrail.streaming.files import PACK_BYTES
from shoptrail.streaming.job import BATCH_INTERVAL

CommandArgs = argparse.Namespace
CommandHandler = Callable[[SparkSession, CommandArgs], DataFrame | None]


def setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


OPTIONS = {
    "data": {
        "required": True,
        "help": "folder of <table>.parquet inputs, or catalog:<database>",
    },
    "input": {"required": True, "help": "folder of input files"},
    "output": {"required": True, "help": "where the result goes"},
    "store": {
        "required": True,
        "help": "folder that keeps the job's tables and progress between runs",
    },
    "feed": {
        "required": True,
        "help": "kafka://<brokers>/<topic>, or a folder that receives Parquet files of records",
    },
    "start": {
        "default": DEFAULT_START,
        "help": 'where a first run starts in a topic: latest (default), earliest, or offsets like {"ads": {"0": 23}}',
    },
    "batch-limit": {
        "type": int,
        "help": "most records of a topic, or files of a folder, in one batch",
    },
    "kafka": {
        "type": setting,
        "action": "append",
        "default": [],
        "help": "NAME=VALUE option of the Kafka connector, such as kafka.security.protocol=SSL",
    },
    "visits": {
        "required": True,
        "help": "folder that receives Parquet files of visit rows",
    },
    "condition": {
        "type": Condition.from_json,
        "default": Condition(),
        "help": "JSON object with startDate, endDate and targetPageFlow; a blank bound does not apply",
    },
    "by-day": {
        "action": "store_true",
        "help": "the data is an output of visits-by-day; open only the days needed",
    },
    "task-id": {
        "help": "names the run; a retry passes the same one (default: a new id)"
    },
    "jdbc": {
        "type": setting,
        "action": "append",
        "help": "NAME=VALUE option for a JDBC copy, url at least",
    },
    "database": {"required": True, "help": "catalog database to load into"},
    "load-id": {
        "required": True,
        "help": "names the load, so that applying it again changes nothing",
    },
    "seed": {
        "type": int,
        "required": True,
        "help": "the same seed draws the same sessions",
    },
    "packed": {
        "action": "store_true",
        "help": "the input is a pack and not a folder of files",
    },
    "pack-bytes": {
        "type": int,
        "default": PACK_BYTES,
        "help": "size limit of a pack of several files",
    },
    "limit": {
        "type": int,
        "default": DAILY_LIMIT,
        "help": "daily clicks on one ad that a user may make",
    },
    "reaches": {
        "type": int,
        "default": COUNTER_LIMIT,
        "help": "stored daily count at which a user is listed",
    },
    "interval": {
        "default": BATCH_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "catch-up": {"action": "store_true", "help": "process what is there and stop"},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of those that 'queries' lists",
    },
    "table": {"required": True, "help": "name of a table of the store"},
    "save": {"help": "new folder for the result as Parquet (default: print it)"},
}


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. If ``run`` returns a DataFrame, it is printed."""

    name: str
    run: CommandHandler
    options: tuple[str, ...]

    @property
    def summary(self) -> str:
        return self.run.__doc__


class CommandRegistry:
    """A module's commands, registered by decorating their handlers with ``add``."""

    def __init__(self, *shared_options: str):
        self._shared_options = shared_options
        self._commands: list[Command] = []

    def __iter__(self) -> Iterator[Command]:
        return iter(self._commands)

    def add(
        self, name: str, *options: str
    ) -> Callable[[CommandHandler], CommandHandler]:
        def register(handler: CommandHandler) -> CommandHandler:
            self._commands.append(
                Command(name, handler, (*options, *self._shared_options))
            )
            return handler

        return register
