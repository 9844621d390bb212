"""Stream the ad-click feed from a Kafka topic or a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.sources.tables import watch_folder

TOPIC_PREFIX = "kafka://"
DEFAULT_START = "latest"


@dataclass(frozen=True)
class Topic:
    """A topic, and further options of Spark's Kafka connector, such as ``kafka.security.protocol``."""

    brokers: str
    name: str
    settings: Mapping[str, str]

    @classmethod
    def at(
        cls, address: str, settings: Mapping[str, str] | None = None
    ) -> Topic | None:
        """Parse ``kafka://host:port,host:port/name`` into a topic. Return ``None`` for non-Kafka addresses."""
        if not address.startswith(TOPIC_PREFIX):
            return None
        brokers, _, name = address.removeprefix(TOPIC_PREFIX).partition("/")
        if not brokers or not name:
            raise ValueError(f"expected {TOPIC_PREFIX}<brokers>/<topic>, got {address}")
        return cls(brokers, name, settings or {})

    def reader_options(
        self, start: str = DEFAULT_START, records_per_batch: int | None = None
    ) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": start,
        }
        if records_per_batch:
            options["maxOffsetsPerTrigger"] = str(records_per_batch)
        return {**options, **self.settings}

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.settings,
        }


def stream_ad_feed(
    spark: SparkSession,
    address: str,
    start: str = DEFAULT_START,
    batch_limit: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream ad records, reading at most ``batch_limit`` Kafka records or files per micro-batch.

    On the first run, a folder is read in full and a topic is read from ``start``: ``latest``, ``earliest``,
    or offsets such as ``{"ads": {"0": 23}}``. Later runs resume from the job's checkpoint.
    """
    topic = Topic.at(address, settings)
    if topic is None:
        return watch_folder(spark, address, "ad_click_feed", batch_limit)
    return convert_to_feed_records(
        spark.readStream.format("kafka")
        .options(**topic.reader_options(start, batch_limit))
        .load()
    )


def convert_to_feed_records(messages: DataFrame) -> DataFrame:
    """Map Kafka messages to the ad-click feed schema."""
    return messages.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").cast("string").alias("value"),
    )
