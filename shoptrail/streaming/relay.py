"""Copy the raw ad feed to another topic or directory to replay or migrate its backlog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, map_from_entries, struct
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.sinks.store import Store
from shoptrail.sources.schemas import build_ddl
from shoptrail.sources.topics import Topic
from shoptrail.streaming.job import StreamingJob

SOURCE_POSITION_COLUMNS = ("partition_id", "record_offset")


class RelayJob(StreamingJob):
    """Publish every record unparsed, along with its source partition and offset.

    A directory sink is exactly-once and keeps the feed's schema, so any streaming job can use it as a source.
    A Kafka sink is at-least-once: an interrupted batch may be written twice, and the headers identify duplicates.
    """

    name = "relay"

    def __init__(
        self, store: Store, address: str, settings: Mapping[str, str] | None = None
    ):
        super().__init__(store)
        self.address = address
        self.topic = Topic.at(address, settings)

    def writer(self, source: DataFrame) -> DataStreamWriter:
        if self.topic is None:
            return source.writeStream.format("parquet").option("path", self.address)
        return (
            to_kafka_messages(source)
            .writeStream.format("kafka")
            .options(**self.topic.writer_options())
        )

    def result(self) -> DataFrame:
        reader = self.store.spark.read
        if self.topic is None:
            return (
                reader.schema(build_ddl("ad_click_feed"))
                .parquet(self.address)
                .select(*SOURCE_POSITION_COLUMNS, "value")
            )
        options = self.topic.reader_options(start="earliest")
        return from_kafka_messages(
            reader.format("kafka").options(**options, includeHeaders=True).load()
        )


def to_kafka_messages(records: DataFrame) -> DataFrame:
    """Convert records to Kafka messages, keyed by source partition to preserve per-partition ordering."""
    as_bytes = {
        name: col(name).cast("string").cast("binary")
        for name in SOURCE_POSITION_COLUMNS
    }
    headers = [
        struct(lit(name).alias("key"), value.alias("value"))
        for name, value in as_bytes.items()
    ]
    return records.select(
        as_bytes["partition_id"].alias("key"), "value", array(*headers).alias("headers")
    )


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Decode the source partition, offset and value from messages built by :func:`to_kafka_messages`."""
    position_columns = [
        map_from_entries("headers")[name].cast("string").cast("bigint").alias(name)
        for name in SOURCE_POSITION_COLUMNS
    ]
    return messages.select(*position_columns, col("value").cast("string"))
