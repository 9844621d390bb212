"""Text sinks: files, Kafka topics and the console."""

from __future__ import annotations

import sys
from collections.abc import Mapping
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from shoptrail.sources.topics import Topic


def write_sorted_tsv(rows: DataFrame, folder: str) -> None:
    """Write tab-separated lines to a new folder, sorted by the first column in byte order.

    The output is range-partitioned, so reading the files in name order gives a globally sorted result.
    """
    rows.orderBy(rows.columns[0]).select(concat_ws("\t", *rows.columns)).write.text(
        folder
    )


def publish_lines(
    lines: DataFrame, address: str, settings: Mapping[str, str] | None = None
) -> None:
    """Publish each ``line`` as one record to ``kafka://<brokers>/<topic>``, or write it to a new folder.

    Folder output is Parquet with a ``value`` column, so a line with an embedded newline remains one record.
    """
    writer = lines.select(col("line").alias("value")).write
    topic = Topic.at(address, settings)
    if topic is None:
        writer.parquet(address)
    else:
        writer.format("kafka").options(**topic.writer_options()).save()


def print_rows(rows: DataFrame, out: TextIO | None = None) -> None:
    """Print a header and every row, tab-separated, fetching one partition at a time."""
    out = out or sys.stdout
    print(*rows.columns, sep="\t", file=out)
    for row in rows.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t", file=out)
