"""Helpers for running NumPy code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.shipping import ship_package

Columns = Mapping[str, Any]

# Bytes of text per batch: small enough that the derived arrays stay in the CPU cache.
BATCH_BYTES = 1 << 20

# Fixed overhead added to each row's size, which also caps the number of rows per batch.
ROW_BYTES = 64


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns ``func`` computes for each batch of texts, as declared by ``schema_ddl`` (e.g. ``"n long"``)."""
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(added_schema)
    docs = docs.drop(*added_schema.names)

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", batch_bytes):
            result = _to_record_batch(func(extract_texts(batch)), arrow_schema)
            yield pa.record_batch(
                batch.columns + result.columns,
                names=batch.schema.names + arrow_schema.names,
            )

    ship_package(docs.sparkSession)
    # Use positional names: mapInArrow resolves input columns by name, which fails for names containing a dot.
    renamed = docs.toDF(
        *(
            name if name == "text" else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    return renamed.mapInArrow(
        append_columns, StructType(renamed.schema.fields + added_schema.fields)
    ).toDF(*docs.columns, *added_schema.names)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. The columns it yields must match ``schema_ddl``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    ship_package(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema_ddl,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group, producing columns that match ``schema_ddl``. The caller must bound group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(_to_record_batch(func(group), arrow_schema)), schema_ddl
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``batch_bytes`` bytes of ``column``, plus one value."""
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        slice_ids = np.cumsum(row_sizes, dtype=np.int64) // batch_bytes
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def extract_texts(batch: pa.RecordBatch) -> pa.Array:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
