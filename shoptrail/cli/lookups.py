"""Commands that run a named query or read a table from a job's store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.cli.commands import CommandArgs, CommandRegistry
from shoptrail.queries.catalog import QUERIES
from shoptrail.sinks.store import Store

commands = CommandRegistry()


def _save_or_return(df: DataFrame, args: CommandArgs) -> DataFrame | None:
    return df.write.parquet(args.save) if args.save else df


@commands.add("queries")
def queries(spark: SparkSession, args: CommandArgs) -> None:
    """List the named queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name}\t{query_fn.__doc__}")


@commands.add("query", "name", "data", "save")
def query(spark: SparkSession, args: CommandArgs) -> DataFrame | None:
    """Run a named query with its default parameters."""
    return _save_or_return(QUERIES[args.name](spark, args.data), args)


@commands.add("stored-table", "store", "table", "save")
def stored_table(spark: SparkSession, args: CommandArgs) -> DataFrame | None:
    """Read a table from a job's store as of the latest commit; safe while the job is running."""
    store = Store(spark, args.store)
    return _save_or_return(store.read(store.table(args.table)), args)


@commands.add("stale-paths", "store")
def stale_paths(spark: SparkSession, args: CommandArgs) -> None:
    """List the directories and files that a stopped job's store no longer needs."""
    for path in Store(spark, args.store).stale_paths():
        print(path)
