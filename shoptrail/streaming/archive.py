"""Streaming jobs that store individual clicks: a full archive and a deduplicated table for billing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_millis, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import HOUR_MS
from shoptrail.plans.ad_records import (
    CLICK_COLUMNS,
    parse_valid_clicks,
    is_late_arrival,
    parse_records,
)
from shoptrail.sinks.store import Table
from shoptrail.streaming.job import (
    StreamingJob,
    StatefulAdJob,
    union_streams,
    select_stream,
)

# Archive partition for records that are not valid clicks.
REJECTED_FOLDER = "rejected"

# On-time clicks are grouped into files by source partition and offset ranges of this size.
RECORDS_PER_FILE = 1_000_000

_RECORD_DDL = "partition_id bigint, record_offset bigint, arrived_at timestamp"
_CLICK_DDL = "ts_ms bigint, click_date string, area string, city string, userid string, adid string"

UNIQUE_CLICKS = Table("unique_clicks", _CLICK_DDL)
LATE_CLICKS = Table("late_clicks", f"{_RECORD_DDL}, {_CLICK_DDL}")
BILLING_COUNTS = Table(
    "billing_counts",
    "click_date string, adid string, unique_clicks bigint, resent_clicks bigint, late_clicks bigint",
    keys=("click_date", "adid"),
    combine=dict.fromkeys(("unique_clicks", "resent_clicks", "late_clicks"), "sum"),
)


class Archive(StreamingJob):
    """Archives clicks partitioned by event date. Invalid records go to ``rejected`` with their raw value.

    Spark's file sink records each batch's files in a metadata log that readers use, giving exactly-once output.
    """

    name = "archive"
    columns = f"{_RECORD_DDL}, {_CLICK_DDL}, value string, reject_reason string"

    @property
    def folder(self) -> str:
        return f"{self.store.root.uri}/archive"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        records = parse_records(source).withColumns(
            {
                "value": when(col("reject_reason").isNotNull(), col("value")),
                "folder": coalesce("click_date", lit(REJECTED_FOLDER)),
            }
        )
        # Group the few late and rejected records by folder and arrival hour to avoid a small file per task and folder.
        offset_bucket = xxhash64(
            "partition_id", floor_div(col("record_offset"), RECORDS_PER_FILE)
        )
        file_key = when(~is_late_arrival(HOUR_MS), offset_bucket).otherwise(
            floor_div(unix_millis("arrived_at"), HOUR_MS)
        )
        repartitioned = records.repartition("folder", file_key)
        return (
            repartitioned.writeStream.format("parquet")
            .partitionBy("folder")
            .option("path", self.folder)
        )

    def records(self) -> DataFrame:
        return self.store.spark.read.schema(f"{self.columns}, folder string").parquet(
            self.folder
        )

    def result(self) -> DataFrame:
        return (
            self.records()
            .groupBy("partition_id", "folder")
            .agg(
                count("*").alias("records"),
                F.min("record_offset").alias("min_offset"),
                F.max("record_offset").alias("max_offset"),
            )
        )


class ClickDeduplication(StatefulAdJob):
    """Deduplicates resent clicks and routes clicks more than an hour late to a separate table.

    The state store tracks previously seen clicks. No watermark is used, because it would drop clicks from a
    partition or file that is read out of order.
    """

    name = "click_deduplication"

    def changes(self, source: DataFrame) -> DataFrame:
        clicks = (
            parse_valid_clicks(source)
            .drop("value")
            .withColumn("is_late", is_late_arrival(HOUR_MS))
        )
        return union_streams(
            fresh=clicks.where(~col("is_late")).select(*CLICK_COLUMNS).dropDuplicates(),
            clicks=clicks,
        )

    def publish(self, changed: DataFrame) -> None:
        unique_clicks = select_stream(changed, "fresh")
        clicks = select_stream(changed, "clicks")
        late_clicks = clicks.where("is_late")
        on_time_clicks = clicks.where(~col("is_late"))
        # Count every on-time click as resent, then reclassify each first occurrence as unique.
        deltas = (
            _compute_billing_deltas(on_time_clicks, resent=1)
            .union(_compute_billing_deltas(unique_clicks, unique=1, resent=-1))
            .union(_compute_billing_deltas(late_clicks, late=1))
        )
        self.side_by_side(
            lambda: self.store.write(UNIQUE_CLICKS, unique_clicks),
            lambda: self.store.write(LATE_CLICKS, late_clicks),
            lambda: self.store.write(BILLING_COUNTS, deltas),
        )

    def result(self) -> DataFrame:
        return self.store.read(BILLING_COUNTS)


def _compute_billing_deltas(
    clicks: DataFrame, unique: int = 0, resent: int = 0, late: int = 0
) -> DataFrame:
    """Return one row of billing count deltas per click, keyed by day and ad."""
    deltas = {"unique_clicks": unique, "resent_clicks": resent, "late_clicks": late}
    return clicks.select(
        *BILLING_COUNTS.keys,
        *[lit(delta).alias(name) for name, delta in deltas.items()],
    )
