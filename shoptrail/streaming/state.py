"""Keyed state, managed and checkpointed by Spark, for updates that built-in aggregates cannot express.

Transferring one key's state to Python takes milliseconds, which is too much overhead for the few rows of a single
user or session. State is therefore keyed by a :func:`shard` of many of them and updated with vectorized operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptrail.shipping import ship_package

# Pre-aggregates a table into an equivalent one with the same schema and, where possible, fewer rows.
CombineFn = Callable[[pa.Table], pa.Table]

# Takes a key's previous state, if any, and its new rows; returns the new state and the rows to emit.
StateUpdateFn = Callable[[pa.Table | None, pa.Table], tuple[pa.Table, pa.Table]]

# A key's buffered rows are combined once they exceed this count, and again whenever the count has doubled.
MIN_ROWS_TO_COMBINE = 100_000


def shard(key_column: str, num_shards: int) -> Column:
    """Hash ``key_column`` to a shard ID. ``num_shards`` must not change for an existing checkpoint."""
    return pmod(xxhash64(key_column), lit(num_shards)).alias("shard")


def with_keyed_state(
    df: DataFrame,
    keys: Sequence[str],
    combine_fn: CombineFn,
    update_fn: StateUpdateFn,
    output_schema: str,
) -> DataFrame:
    """Apply ``update_fn`` to each key in a micro-batch, emitting rows that match ``output_schema``.

    Spark does no map-side aggregation before the stateful shuffle, so ``combine_fn`` is first applied within
    each input partition to reduce skew from hot keys.
    """
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_fn(pa.table(batch)).to_batches()

    def update_state(
        _: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        chunks = []
        combine_threshold = MIN_ROWS_TO_COMBINE
        for pdf in pdfs:
            chunks.append(
                pa.table(
                    [pdf[name].to_numpy() for name in arrow_schema.names],
                    schema=arrow_schema,
                )
            )
            if sum(map(len, chunks)) > combine_threshold:
                chunks = [combine_fn(pa.concat_tables(chunks))]
                combine_threshold = max(combine_threshold, 2 * len(chunks[0]))
        previous_state = (
            pa.ipc.open_stream(state.get[0]).read_all() if state.exists else None
        )
        new_state, output = update_fn(previous_state, pa.concat_tables(chunks))
        state.update((_serialize_state(new_state),))
        if len(output):
            yield output.to_pandas(use_threads=False)

    ship_package(df.sparkSession)
    grouped = df.mapInArrow(pre_aggregate, schema).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        "entries binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def folded(table: pa.Table, aggregations: Mapping[str, str]) -> pa.Table:
    """Apply ``aggregations`` (column name to ``sum``, ``min`` or ``max``), grouping by all other columns."""
    group_keys = [name for name in table.column_names if name not in aggregations]
    aggregated = table.group_by(group_keys, use_threads=False).aggregate(
        list(aggregations.items())
    )
    return aggregated.rename_columns([*group_keys, *aggregations]).select(
        table.column_names
    )


def factorize_strings(strings: pa.ChunkedArray) -> np.ndarray:
    """Dictionary-encode strings as zero-based integer codes."""
    return strings.combine_chunks().dictionary_encode().indices.to_numpy()


def _serialize_state(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()
