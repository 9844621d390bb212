"""Base classes and helpers for streaming jobs with exactly-once writes to the store."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.concurrency import side_by_side
from shoptrail.filesystem import HadoopPath
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.ad_records import parse_records, get_rejected_records
from shoptrail.scratch import cached
from shoptrail.sinks.store import Store, Table

BATCH_INTERVAL = "5 seconds"

REJECTED_AD_RECORDS = Table(
    "rejected_ad_records",
    "partition_id bigint, record_offset bigint, arrived_at timestamp, value string, reject_reason string",
)


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their results and checkpoint under the store's root directory."""

    name: ClassVar[str]

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer from ``source`` to the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self, source: DataFrame, interval: str = BATCH_INTERVAL
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._checkpointed(source).trigger(processingTime=interval).start()

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all currently available input, stop, and return the result."""
        self._checkpointed(source).trigger(availableNow=True).start().awaitTermination()
        return self.result()

    @property
    def _checkpoint(self) -> HadoopPath:
        return self.store.root / f"progress/{self.name}"

    def _checkpointed(self, source: DataFrame) -> DataStreamWriter:
        return self.writer(source).option("checkpointLocation", self._checkpoint.uri)


class StoreJob(StreamingJob):
    """Base class for jobs that incrementally update tables in the store.

    Each micro-batch is committed atomically under its batch ID, so it is safe for Spark to replay the last
    batch after a restart. If the checkpoint is lost, the query gets a new ID. The store uses that ID to
    distinguish the new query's batches from replays, and rejects them.
    """

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return source

    @abstractmethod
    def update(self, batch: DataFrame) -> None:
        """Apply one micro-batch of :meth:`transform` output to the store."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )

    def process(self, batch: DataFrame, batch_id: int) -> bool:
        """Commit one micro-batch. Return ``False`` if it is a replay of an already committed batch."""
        query_id = json.loads((self._checkpoint / "metadata").read_text())["id"]
        return self.store.apply(
            lambda: self.update(batch), self.name, batch_id, f"query {query_id}"
        )

    def side_by_side(self, *tasks: Callable[[], object]) -> None:
        side_by_side(self.store.spark, *tasks)


class AdJob(StoreJob):
    """Base class for ad feed jobs that read and parse each batch once and quarantine invalid click records."""

    def update(self, batch: DataFrame) -> None:
        is_click = col("reject_reason").isNull()
        with cached(
            parse_records(batch).withColumn("value", when(~is_click, col("value")))
        ) as records:
            self.side_by_side(
                lambda: self.store.write(REJECTED_AD_RECORDS, records.where(~is_click)),
                lambda: self.add_clicks(records.where(is_click)),
            )

    @abstractmethod
    def add_clicks(self, clicks: DataFrame) -> None:
        """Apply one micro-batch of valid clicks to the store."""


class StatefulJob(StoreJob):
    """Base class for jobs with a stateful :meth:`transform`. Spark manages the state; batches contain only updates."""

    def process(self, batch: DataFrame, batch_id: int) -> bool:
        # Spark only updates its state when the batch is computed, so materialize it once, even on a replay.
        with cached(batch):
            batch.count()
            return super().process(batch, batch_id)


class StatefulJobWithRejects(StatefulJob):
    """A stateful job that unions state updates and rejected records in one query to commit them atomically."""

    rejected_table: ClassVar[Table]

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Return the stream of state updates."""

    @abstractmethod
    def rejected(self, source: DataFrame) -> DataFrame:
        """Return the invalid input records, each with a ``reject_reason``."""

    @abstractmethod
    def publish(self, updates: DataFrame) -> None:
        """Write one micro-batch of :meth:`changes` output to the store."""

    def transform(self, source: DataFrame) -> DataFrame:
        return self.changes(source).unionByName(
            self.rejected(source), allowMissingColumns=True
        )

    def update(self, batch: DataFrame) -> None:
        is_update = col("reject_reason").isNull()
        self.side_by_side(
            lambda: self.store.write(self.rejected_table, batch.where(~is_update)),
            lambda: self.publish(batch.where(is_update)),
        )


class StatefulAdJob(StatefulJobWithRejects):
    """Base class for stateful ad feed jobs that quarantine invalid click records."""

    rejected_table = REJECTED_AD_RECORDS

    def rejected(self, source: DataFrame) -> DataFrame:
        return get_rejected_records(source)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Tag streams by name and union them, so each micro-batch covers the same input range for all of them."""
    tagged_streams = [
        df.withColumn("_strand", lit(name)) for name, df in streams.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_streams
    )


def select_stream(batch: DataFrame, name: str) -> DataFrame:
    """Select one stream's rows from :func:`union_streams` output. Columns specific to other streams are null."""
    return batch.where(col("_strand") == name)


def update_top_n(
    store: Store,
    table: Table,
    updates: DataFrame,
    item_column: str,
    order_by: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Overwrite and return the top ``n`` rows of each group with updated totals, grouping by the table's keys.

    Totals never decrease, so the new top N can be computed from the previous top N and the updated totals
    without reading the totals of any other items.
    """
    candidates = updates.select(
        *[name for name in table.schema.names if name != "ranking"]
    )
    if not store.is_empty(table):
        previous_top_n = store.read(
            table, matching=updates.select(*table.keys).distinct()
        ).drop("ranking")
        candidates = candidates.unionByName(
            previous_top_n.join(updates, [*table.keys, item_column], "left_anti")
        )
    return store.write(table, top_n_per_group(candidates, table.keys, order_by, n))
