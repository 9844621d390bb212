"""Streaming jobs that ingest files as they arrive in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from shoptrail.plans import packing, traffic
from shoptrail.scratch import cached
from shoptrail.sinks.store import Store, Table
from shoptrail.streaming.job import StatefulJobWithRejects, StoreJob

PACK_BYTES = 128 * 1024 * 1024

REJECTED_LINES = Table(
    "rejected_traffic_lines", "file_name string, line string, reject_reason string"
)
PHONE_TOTALS = Table(
    "phone_totals",
    "phone string, records bigint, up_bytes bigint, down_bytes bigint, total_bytes bigint",
    keys=("phone",),
)
PACK_INDEX = Table("pack_index", "path string, byte_length bigint, pack_name string")


class PhoneTrafficJob(StatefulJobWithRejects):
    """Maintains running byte totals per phone across all ingested log files."""

    name = "phone_traffic"
    rejected_table = REJECTED_LINES

    def changes(self, source: DataFrame) -> DataFrame:
        return traffic.sum_traffic_by_phone(source)

    def rejected(self, source: DataFrame) -> DataFrame:
        return traffic.get_rejected_lines(source)

    def publish(self, changed: DataFrame) -> None:
        self.store.write(PHONE_TOTALS, traffic.compute_byte_totals(changed))

    def result(self) -> DataFrame:
        return self.store.read(PHONE_TOTALS)


class FilePackingJob(StoreJob):
    """Compacts incoming files into Parquet packs of paths and contents, and maintains a file-to-pack index.

    A pack's name is its folder path relative to ``packs``. Packs become visible only once they are indexed,
    so output from an interrupted batch is never read.
    """

    name = "file_packing"

    def __init__(self, store: Store, limit_bytes: int = PACK_BYTES):
        super().__init__(store)
        self.limit_bytes = limit_bytes
        self.packs = store.root / "packs"
        self.packs.make_folder()

    def transform(self, source: DataFrame) -> DataFrame:
        return packing.filter_visible_files(source)

    def process(self, batch: DataFrame, batch_id: int) -> bool:
        with cached(batch):
            if super().process(batch, batch_id):
                return True
            # A replayed batch lists the folder again and may find new files. Only replays need to read the index.
            self.store.apply(
                lambda: self.update(batch.join(self.index(), "path", "left_anti"))
            )
            return False

    def update(self, batch: DataFrame) -> None:
        if not batch.count():
            return
        folder = self.packs.new_folder("batch")
        packing.assign_packs(batch, self.limit_bytes).write.mode("append").partitionBy(
            "pack"
        ).parquet(folder.uri)
        self.store.write(PACK_INDEX, self._read_packs(folder.uri))

    def index(self) -> DataFrame:
        return self.store.read(PACK_INDEX)

    def files(self) -> DataFrame:
        """Read all files from the indexed packs as ``path``, ``content``, ``byte_length`` and ``pack_name``."""
        indexed_packs = self.index().select("pack_name").distinct()
        return self._read_packs(self.packs.uri).join(
            indexed_packs, "pack_name", "left_semi"
        )

    def result(self) -> DataFrame:
        return packing.compute_checksums(self.files(), "pack_name")

    def _read_packs(self, folder: str) -> DataFrame:
        reader = self.store.spark.read.schema(
            "path string, content binary, byte_length bigint"
        )
        pack_name = regexp_extract("_metadata.file_path", r"([^/]+/[^/]+)/[^/]+\z", 1)
        return (
            reader.option("recursiveFileLookup", True)
            .parquet(folder)
            .withColumn("pack_name", pack_name)
        )
