"""Read the shop's tables from the catalog or from a folder of ``<table>.parquet`` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail.filesystem import escape_glob
from shoptrail.sources.schemas import enforce_schema, build_ddl

CATALOG_PREFIX = "catalog:"

# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 64 * 1024**3

# Spark ignores new files this much older than the latest file. The default of one week would skip backfills.
MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table and validate its schema. ``source`` is a folder or ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return enforce_schema(spark.table(_qualify_table_name(source, table)), table)
    return enforce_schema(spark.read.parquet(f"{source}/{table}.parquet"), table)


def read_visits(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "user_visit_action")


def read_ad_feed(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "ad_click_feed")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that ingests every new file, regardless of age, in micro-batches of bounded size."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **rate_limit)


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in ``folder``, processing each file once."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(build_ddl(table))
        .parquet(folder)
    )


def stream_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a table as a stream. ``source`` is a folder or ``catalog:<database>``."""
    if source.startswith(CATALOG_PREFIX):
        return enforce_schema(
            build_file_stream_reader(spark).table(_qualify_table_name(source, table)),
            table,
        )
    # Spark can only stream a single file through a glob pattern, so wrap the name in braces.
    return watch_folder(spark, f"{escape_glob(source)}/{{{table}.parquet}}", table)


def _qualify_table_name(source: str, table: str) -> str:
    return f"`{source.removeprefix(CATALOG_PREFIX)}`.{table}"
