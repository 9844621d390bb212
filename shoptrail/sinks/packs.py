"""Packs: Hadoop SequenceFiles that store many small files as (path, bytes) records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.filesystem import HadoopPath
from shoptrail.sources.schemas import build_ddl

_OUTPUT_FORMAT_CLASS = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_KEY_CLASS = "org.apache.hadoop.io.Text"
_VALUE_CLASS = "org.apache.hadoop.io.BytesWritable"


def write_pack(files: DataFrame, folder: str) -> None:
    """Write ``path`` and ``content`` as SequenceFiles in a new folder, globally sorted by path in byte order.

    Spark supports this format only through the RDD API; sorting and partitioning still use the DataFrame API.
    """
    HadoopPath(files.sparkSession, folder).require_absent()
    records = files.select("path", "content").orderBy("path").rdd.map(tuple)
    records.saveAsNewAPIHadoopFile(
        folder, _OUTPUT_FORMAT_CLASS, keyClass=_KEY_CLASS, valueClass=_VALUE_CLASS
    )


def read_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Read a pack into a DataFrame with ``path`` and ``content`` columns."""
    records = spark.sparkContext.sequenceFile(folder, _KEY_CLASS, _VALUE_CLASS)
    return spark.createDataFrame(records, build_ddl("small_files"), verifySchema=False)
