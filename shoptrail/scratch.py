"""Materialization and caching of reused intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.filesystem import HadoopPath, OwnedPath
from shoptrail.session import get_shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ROWS_PER_FILE = 50_000

_run_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, OwnedPath] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the cluster's shared folder; it is cleaned up when the application exits."""
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or _get_fallback_folder(
        spark
    )
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = HadoopPath(spark, shared_folder).new_folder("shoptrail")
        folder.remove_at_exit()
        _run_folders[run_key] = folder.uri
    return f"{_run_folders[run_key]}/{prefix}-{uuid.uuid4().hex}"


def _get_fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics, so a later
    join broadcasts the result exactly when it is small enough.
    """
    folder = OwnedPath(df.sparkSession, new_scratch_path(df.sparkSession, "rows"))
    df.write.parquet(folder.uri)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.uri)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed, such as earlier iterations."""
    for df in materialized_dfs:
        _materialized_paths.pop(df).remove()


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` narrow rows to avoid the overhead of small files."""
    return df.coalesce(max_rows // ROWS_PER_FILE + 1)


def materialize_balanced(df: DataFrame) -> DataFrame:
    """Repartition evenly, then :func:`materialize`. Use for small rows that are expensive to process."""
    return materialize(df.repartition(get_shuffle_partitions(df.sparkSession)))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    A chain of materialized steps then needs only enough executor disk space for its largest step.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
