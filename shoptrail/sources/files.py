"""File sources that read a folder line by line or as whole files.

Spark's built-in file sources skip empty files and folders starting with ``_`` or ``.``, and they list a directory
tree in a single process. Whole files are therefore listed and read on the executors using Arrow filesystems.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.filesystem import HadoopPath
from shoptrail.functions.text import is_hidden_file
from shoptrail.session import get_shuffle_partitions
from shoptrail.shipping import ship_package
from shoptrail.sources.tables import build_file_stream_reader

# Subfolders are repartitioned across tasks down to this depth. Below it, one task lists each subtree recursively.
PARALLEL_LISTING_DEPTH = 2

_CONTENT_BATCH_BYTES = 32 * 1024 * 1024


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files under ``folder`` as rows of ``file_name`` and ``line``."""
    return _select_lines_with_file_name(
        spark.read.option("recursiveFileLookup", True).text(folder)
    )


def watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files as they arrive under ``folder``, processing each file once."""
    return _select_lines_with_file_name(
        build_file_stream_reader(spark).option("recursiveFileLookup", True).text(folder)
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder``, including empty ones, as a row of relative ``path`` and ``content``.

    A file is skipped as hidden only if its own name starts with ``_`` or ``.``.
    """
    tree = _DirectoryTree.at(spark, folder)
    return tree.contents(
        tree.paths(spark.range(1, numPartitions=1)).repartition(
            get_shuffle_partitions(spark), "path"
        )
    )


def watch_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the rows of :func:`read_whole_files`, emitting each path once regardless of file age.

    Every micro-batch lists the tree. Paths are deduplicated against streaming state, so only new files are read.
    """
    tree = _DirectoryTree.at(spark, folder)
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return tree.contents(tree.paths(trigger_df).dropDuplicates())


def _select_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


@dataclass(frozen=True)
class _DirectoryTree:
    """A directory tree that executors list and read through an Arrow filesystem."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> _DirectoryTree:
        root = HadoopPath(spark, folder)
        if not root.exists():
            raise FileNotFoundError(f"{root.uri} does not exist")
        ship_package(spark)
        return cls(
            root.uri.removesuffix(root.path).replace("s3a:", "s3:") + quote(root.path)
        )

    def paths(self, trigger_df: DataFrame) -> DataFrame:
        """List the ``path`` of every non-hidden file, once per row of ``trigger_df``."""
        entries = trigger_df.select(lit("").alias("path"), lit(False).alias("is_file"))
        for _ in range(PARALLEL_LISTING_DEPTH):
            entries = entries.mapInArrow(
                partial(self._open_folders, recursive=False), entries.schema
            )
            entries = entries.repartition(
                get_shuffle_partitions(trigger_df.sparkSession), "path"
            )
        entries = entries.mapInArrow(
            partial(self._open_folders, recursive=True), entries.schema
        )
        return entries.where(col("is_file") & ~is_hidden_file(col("path"))).select(
            "path"
        )

    def contents(self, paths: DataFrame) -> DataFrame:
        return paths.mapInArrow(self._read_files, "path string, content binary")

    def _open_folders(
        self, batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        fs, root = self._connect()
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for folder in (
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            ):
                entries = fs.get_file_info(
                    FileSelector(
                        root + folder, allow_not_found=True, recursive=recursive
                    )
                )
                entries = [
                    entry
                    for entry in entries
                    if entry.type in (FileType.File, FileType.Directory)
                ]
                paths = [entry.path.removeprefix(root) for entry in entries]
                yield pa.record_batch(
                    [paths, [entry.is_file for entry in entries]], schema=batch.schema
                )

    def _read_files(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fs, root = self._connect()
        files, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open_input_stream(root + path, compression=None) as stream:
                files.append({"path": path, "content": stream.read()})
            buffered_bytes += len(path) + len(files[-1]["content"])
            if buffered_bytes >= _CONTENT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(files)
                files, buffered_bytes = [], 0
        if files:
            yield pa.RecordBatch.from_pylist(files)

    def _connect(self) -> tuple[FileSystem, str]:
        fs, root = FileSystem.from_uri(self.uri)
        return fs, root.rstrip("/") + "/"
