"""Distribution of this package to the executors' Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from shoptrail.filesystem import HadoopPath
from shoptrail.scratch import new_scratch_path

_PACKAGE = Path(__file__).resolve().parent
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship this package to the executors, unless it runs from an archive, which Spark already distributes."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        zip_path = HadoopPath(
            spark, f"{new_scratch_path(spark, 'code')}.zip"
        ).create_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_app_ids.add(sc.applicationId)
