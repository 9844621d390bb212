"""Helpers for small files and directories on any Hadoop-compatible storage (HDFS, object store, local disk).

PySpark has no file-system API, so this module calls into the JVM directly. No other module does.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopPath:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{name}")

    @property
    def path(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.uri} already exists")

    def names(self) -> Iterator[str]:
        """Lazily yield the names of this directory's immediate children."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            yield entries.next().getPath().getName()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob, or None. Other matches stay in the JVM."""
        path_class = getattr(self._spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        sorted_matches = self._fs.globStatus(
            path_class(f"{escape_glob(self.uri)}/{pattern}")
        )
        return (
            sorted_matches[len(sorted_matches) - 1].getPath().getName()
            if sorted_matches
            else None
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> OwnedPath:
        return self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> OwnedPath:
        """Create this file atomically by renaming a temporary file; fail if it already exists."""
        owned_path = OwnedPath(self._spark, self.uri)
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self.uri} was created by another writer")
        return owned_path

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_folder(self, prefix: str) -> OwnedPath:
        """Create a uniquely named subdirectory."""
        subdir = OwnedPath(self._spark, f"{self.uri}/{prefix}-{uuid.uuid4().hex}")
        subdir.make_folder()
        return subdir


class OwnedPath(HadoopPath):
    """A path created by this process. It must not already exist, and only such paths may be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.require_absent()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
