"""Keyed Parquet tables with atomic, exactly-once transactions.

Streaming jobs need upserts and counter increments on append-only storage. Each write therefore goes
to a new folder (a part), and a small commit file lists the parts that make up each table. Readers see
the latest commit, never a partial batch. The commit also records the batch id, so a replayed batch
is detected and skipped. Write cost is proportional to the rows written; parts at the same level are
periodically compacted to keep reads fast. A store supports only one writer at a time.
"""

from __future__ import annotations

import copy
import json
import threading
from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, desc, lit, rank, xxhash64
from pyspark.sql.types import StructType

from shoptrail.filesystem import HadoopPath, OwnedPath
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import new_scratch_path

FOLDERS_PER_MERGE = 8

# Retain superseded files for this many commits so in-flight readers can finish: an hour of 5-second batches.
MAX_RETAINED_COMMITS = 720

# A lookup that spans more periods than this falls back to a full scan instead of an IN filter.
MAX_PERIODS = 1_000

_COMMIT_SECTIONS = ("versions", "applied", "origins", "definitions", "tables")


@dataclass(frozen=True)
class Table:
    """A stored table's schema and its merge strategy for rows with equal ``keys``.

    Without keys, rows are appended. With ``combine``, each listed column is aggregated by its SQL function,
    which supports counters; a key is dropped when its ``vanishes_at_zero`` column sums to 0. Otherwise
    a write is an upsert that replaces all existing rows for the keys it contains.

    ``period`` names a column, such as a date, with few distinct values per batch. Files are sorted by
    it so that lookups can skip data from other periods.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    vanishes_at_zero: str | None = None
    period: str | None = None

    @property
    def replaces(self) -> bool:
        return bool(self.keys) and not self.combine

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def casts(self) -> list[str]:
        return [
            f"CAST(`{col.name}` AS {col.dataType.simpleString()}) AS `{col.name}`"
            for col in self.schema
        ]

    @property
    def file_columns(self) -> str:
        return (
            f"{self.columns}, _version bigint, _cleared boolean"
            if self.replaces
            else self.columns
        )


class Store:
    """The tables under a root folder, as of the latest commit plus any writes in the open transaction."""

    def __init__(
        self, spark: SparkSession, path: str, commits_kept: int = MAX_RETAINED_COMMITS
    ):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._commits_kept = commits_kept
        self._made: dict[str, OwnedPath] = {}
        self._superseded: deque[tuple[int, OwnedPath]] = deque()
        self._in_change = False
        self._table_locks: defaultdict[str, threading.Lock] = defaultdict(
            threading.Lock
        )
        last_commit = (self.root / "commits").last_name("*.json")
        self._state: dict[str, Any] = {
            "commit": 0,
            **{section: {} for section in _COMMIT_SECTIONS},
        }
        if last_commit:
            self._state |= json.loads((self.root / "commits" / last_commit).read_text())

    @property
    def commit_number(self) -> int:
        """The number of the latest commit, or of the one in progress."""
        return self._state["commit"]

    def apply(
        self,
        write_fn: Callable[[], object],
        writer: str | None = None,
        batch: int = 0,
        origin: str | None = None,
    ) -> bool:
        """Run ``write_fn`` and commit its writes atomically.

        Returns ``False`` without running it if ``writer`` has already committed this ``batch``. Spark replays
        only its last batch, so an older batch id means the checkpoint was lost and raises an error. A batch whose
        ``origin`` differs from the writer's previous one, such as another streaming query, is not a replay and
        also raises.
        """
        known_origin = self._state["origins"].get(writer, origin)
        if origin != known_origin:
            raise RuntimeError(
                f"{self.root.uri} already holds {writer} from {known_origin}, and not from {origin}"
            )
        last_batch = self._state["applied"].get(writer, -1)
        if batch == last_batch:
            return False
        if batch < last_batch:
            raise RuntimeError(
                f"{writer} is at batch {batch}, but {self.root.uri} already holds batch {last_batch}"
            )
        previous_state = self._state
        superseded_count = len(self._superseded)
        self._state = copy.deepcopy(previous_state)
        self._state["commit"] += 1
        if writer is not None:
            self._state["applied"][writer] = batch
        if origin is not None:
            self._state["origins"][writer] = origin
        self._in_change = True
        try:
            write_fn()
            commit_file = (self.root / self._commit_file).create_text(
                json.dumps(self._state)
            )
            self._superseded.append((self.commit_number + 1, commit_file))
        except BaseException:
            self._state = previous_state
            while len(self._superseded) > superseded_count:
                self._superseded.pop()
            raise
        finally:
            self._in_change = False
        while (
            self._superseded
            and self._superseded[0][0] <= self.commit_number - self._commits_kept
        ):
            self._superseded.popleft()[1].remove()
        return True

    def table(self, name: str) -> Table:
        """Return the definition of a table that has been written to this store."""
        definitions = self._state["definitions"]
        if name not in definitions:
            raise LookupError(
                f"{self.root.uri} has no table {name}; it has {sorted(definitions)}"
            )
        return Table(**{**definitions[name], "keys": tuple(definitions[name]["keys"])})

    def stale_paths(self) -> Iterator[str]:
        """Yield folders and commit files not referenced by the latest commit. Call only while no writer is running.

        A store never deletes files from previous runs, so use this list for external cleanup.
        """
        in_use = {
            part["folder"] for parts in self._state["tables"].values() for part in parts
        }
        in_use.add(self._commit_file)
        for parent in (
            [*self._state["definitions"], "commits"] if self.commit_number else []
        ):
            paths = (f"{parent}/{name}" for name in (self.root / parent).names())
            yield from (
                f"{self.root.uri}/{path}" for path in paths if path not in in_use
            )

    def is_empty(self, table: Table) -> bool:
        return not self._parts(table)

    def read(
        self,
        table: Table,
        matching: DataFrame | None = None,
        skipping: Column | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined to ``matching`` on all of that DataFrame's (key) columns.

        Rows that satisfy ``skipping`` are filtered out at scan time, before versions are resolved.
        If the predicate is true for a row, it must therefore be true for all older versions of that row.
        """
        parts = self._parts(table)
        df = self._scan(table, parts)
        if parts and skipping is not None:
            df = df.where(
                ~skipping | F.col("_cleared") if table.replaces else ~skipping
            )
        if parts and matching is not None:
            df = _filter_matching_rows(table, df, matching)
        is_merged = len(parts) <= 1 and all(part["folded"] for part in parts)
        return _select_visible_rows(
            table, df if is_merged else _merge_rows_by_key(table, df)
        )

    def stream(self, table: Table) -> DataFrame:
        """Stream a table that was written exactly once; all rows arrive in the first micro-batch."""
        [part] = self._parts(table)
        return self.spark.readStream.schema(table.columns).parquet(
            f"{self.root.uri}/{part['folder']}"
        )

    def write(
        self,
        table: Table,
        df: DataFrame,
        clear: DataFrame | None = None,
        fold: bool = True,
    ) -> DataFrame:
        """Append, aggregate or upsert ``df`` according to the table definition, and return the written rows.

        ``clear`` holds keys whose existing rows are deleted even if ``df`` has no replacements. ``fold=False``
        defers aggregation to read time, which saves a shuffle when ``df`` has few duplicate keys.
        Writes within one transaction may come from multiple threads.
        """
        if not self._in_change:
            raise RuntimeError("a store is written inside Store.apply")
        df = df.selectExpr(*table.casts)
        with self._table_locks[table.name]:
            self._state["definitions"][table.name] = asdict(table)
            self._merge_small_parts(table)
            if table.replaces:
                df = self._versioned(table, df, clear)
            elif fold:
                df = _merge_rows_by_key(table, df)
            new_parts = self._write_part(table, df, level=0, folded=fold)
            self._state["tables"][table.name] = self._parts(table) + new_parts
        return _select_visible_rows(table, self._scan(table, new_parts))

    @property
    def _commit_file(self) -> str:
        return f"commits/{self.commit_number:020d}.json"

    def _versioned(
        self, table: Table, df: DataFrame, clear: DataFrame | None
    ) -> DataFrame:
        version = self._state["versions"][table.name] = (
            self._state["versions"].get(table.name, 0) + 1
        )
        df = df.withColumn("_cleared", lit(False))
        if clear is not None and not self.is_empty(table):
            tombstones = (
                clear.select(*table.keys).distinct().withColumn("_cleared", lit(True))
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return df.withColumn("_version", lit(version).cast("bigint"))

    def _parts(self, table: Table) -> list[dict[str, Any]]:
        return self._state["tables"].get(table.name, [])

    def _scan(self, table: Table, parts: list[dict[str, Any]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], table.file_columns).limit(0)
        return self.spark.read.schema(table.file_columns).parquet(
            *[f"{self.root.uri}/{p['folder']}" for p in parts]
        )

    def _write_part(
        self, table: Table, df: DataFrame, level: int, folded: bool = True
    ) -> list[dict[str, Any]]:
        """Write a new part and return a list with its metadata entry, or an empty list if it has no rows."""
        folder = (self.root / table.name).new_folder("rows")
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if table.period:
            df = df.sortWithinPartitions(table.period)
        df.write.mode("append").parquet(folder.uri)
        if not observation.get["rows"]:
            folder.remove()
            return []
        part = {
            "folder": folder.uri.removeprefix(f"{self.root.uri}/"),
            "level": level,
            "folded": folded,
        }
        self._made[part["folder"]] = folder
        return [part]

    def _merge_small_parts(self, table: Table) -> None:
        """Compact the newest parts into one whenever ``FOLDERS_PER_MERGE`` of them share a compaction level."""
        while True:
            older, newest = (
                self._parts(table)[:-FOLDERS_PER_MERGE],
                self._parts(table)[-FOLDERS_PER_MERGE:],
            )
            if (
                len(newest) < FOLDERS_PER_MERGE
                or newest[0]["level"] != newest[-1]["level"]
            ):
                return
            df = _merge_rows_by_key(table, self._scan(table, newest))
            if table.replaces and not older:
                df = df.where(~F.col("_cleared"))
            if table.period:
                df = df.repartitionByRange(
                    table.period, xxhash64(*(table.keys or df.columns))
                )
            else:
                df = df.hint("rebalance")
            self._state["tables"][table.name] = older + self._write_part(
                table, df, newest[0]["level"] + 1
            )
            # Folders from previous runs are left in place: a store instance deletes only what it created.
            owned_folders = [
                self._made.pop(part["folder"])
                for part in newest
                if part["folder"] in self._made
            ]
            self._superseded.extend(
                (self.commit_number, folder) for folder in owned_folders
            )


def _filter_matching_rows(
    table: Table, df: DataFrame, matching: DataFrame
) -> DataFrame:
    """Semi-join to ``matching``, first pruning the scan to its periods if there are at most ``MAX_PERIODS``."""
    if table.period in matching.columns:
        periods = [
            row[0]
            for row in matching.select(table.period).distinct().take(MAX_PERIODS + 1)
        ]
        if len(periods) <= MAX_PERIODS:
            df = df.where(F.col(table.period).isin(periods))
            if matching.columns == [table.period]:
                return df
    return lookup_join(df, matching, matching.columns, "left_semi")


def _merge_rows_by_key(table: Table, df: DataFrame) -> DataFrame:
    """Aggregate rows by key or keep each key's latest version, according to the table definition."""
    if table.combine:
        agg_exprs = [
            call_function(agg_func, F.col(name))
            .cast(table.schema[name].dataType)
            .alias(name)
            for name, agg_func in table.combine.items()
        ]
        df = df.groupBy(*table.keys).agg(*agg_exprs)
        return (
            df.where(F.col(table.vanishes_at_zero) != 0)
            if table.vanishes_at_zero
            else df
        )
    if table.replaces:
        version_rank = rank().over(
            Window.partitionBy(*table.keys).orderBy(desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank).where(F.col("_age") == 1).drop("_age")
        )
    return df


def _select_visible_rows(table: Table, df: DataFrame) -> DataFrame:
    return (df.where(~F.col("_cleared")) if table.replaces else df).select(
        *table.schema.names
    )


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty temporary store that is deleted when the application exits."""
    return Store(spark, new_scratch_path(spark, "store"))
