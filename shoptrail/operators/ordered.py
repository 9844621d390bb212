"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task, and the session shared by all cookieless visitors
is far too large for that. :class:`SlicedWindow` range-partitions such groups into slices, using sampled
rows as boundaries, and evaluates the window per slice. State is carried between slices in one small
summary row per slice. Normal-sized groups form a single slice, and the data is shuffled once.
Sampling affects only how balanced the slices are, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from shoptrail.functions.constants import array_literal
from shoptrail.operators.buckets import with_bucket
from shoptrail.scratch import cached, materialize
from shoptrail.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.shoptrail.minSliceRows"
MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 24

# Caps the collected sample, the boundary list and the broadcast slice summaries, regardless of input size.
MAX_SLICES = 32_768

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function evaluated in three phases.

    ``summarize`` aggregates a slice, ``carry`` propagates the summaries across slices, and ``finish``
    computes each row's value. ``leads`` names a column if its value in the next slice's first row is
    the only state that needs to be carried.
    """

    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]
    leads: str | None = None


def lead(col_name: str) -> SlicedWindowFunction:
    """Return the next row's value of a non-null column determined by the sort key; null on the last row."""
    return SlicedWindowFunction(
        lambda sort_key: min_by(col_name, sort_key),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
        lambda carry, row_window: coalesce(F.lead(col_name).over(row_window), carry),
        leads=col_name,
    )


def lag(col_name: str) -> SlicedWindowFunction:
    """Return the previous row's value of a non-null column determined by the sort key; null on the first row."""
    return SlicedWindowFunction(
        lambda sort_key: max_by(col_name, sort_key),
        lambda summary, slice_window: F.lag(summary).over(slice_window),
        lambda carry, row_window: coalesce(F.lag(col_name).over(row_window), carry),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the cumulative sum of ``value``, including the current row."""

    def finish(carry: Column, row_window: WindowSpec) -> Column:
        slice_sum = F.sum(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return slice_sum + coalesce(carry, lit(0))

    return SlicedWindowFunction(
        lambda sort_key: F.sum(value),
        lambda summary, slice_window: F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        finish,
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1).cast("bigint"))


@dataclass(frozen=True)
class SlicedWindow:
    """Rows grouped by ``key`` and sorted ascending by ``order``, with their slice number in :data:`SLICE_COLUMN`.

    ``is_cut`` is true for rows in groups with multiple slices. Every slice boundary is an actual row, so
    ``next_cut`` is the first row of the next slice, provided no rows have been filtered out.
    """

    sliced: DataFrame
    key: str
    order: tuple[str, ...]
    cut_count: int
    is_cut: Column
    next_cut: Column | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str | None,
        order: Sequence[str],
        only: str | None = None,
    ) -> SlicedWindow:
        """Assign rows to slices. Key and order columns must be non-null; without a key, all rows form one group.

        ``df`` is read more than once, so materialize it first if it is expensive to compute. If only a filter
        is expensive, pass it as the boolean column ``only`` so that sampling evaluates it just for sampled rows.
        """
        if key is None:
            key, df = "_all", df.withColumn("_all", col(order[0]).isNotNull())
        boundaries = _compute_slice_boundaries(df, key, order, only)
        df = _filter_by_flag(df, only)
        if not boundaries:
            return cls(
                df.withColumn(SLICE_COLUMN, lit(0)),
                key,
                tuple(order),
                0,
                lit(False),
                None,
            )
        if any(lower == upper for lower, upper in pairwise(boundaries)):
            # Duplicates of one row exceed the slice size. Add a unique tiebreaker so they can be split.
            df_with_id = materialize(
                df.withColumn("_copy", monotonically_increasing_id())
            )
            return cls.of(df_with_id, key, [*order, "_copy"])

        is_split = col(key).isin(sorted({row[key] for row in boundaries}))
        bounds = [row.asDict() for row in boundaries]
        bound_type = df.select(key, *order).schema.simpleString()
        sliced = with_bucket(
            df, SLICE_COLUMN, when(is_split, struct(key, *order)), bounds, bound_type
        )
        upper_bound = get(array_literal(bounds, bound_type), col(SLICE_COLUMN))
        next_boundary = when(upper_bound[key] == col(key), upper_bound)
        return cls(
            sliced.fillna(0, [SLICE_COLUMN]),
            key,
            tuple(order),
            len(boundaries),
            is_split,
            next_boundary,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(SLICE_COLUMN, "_all", "_copy")

    def where(self, condition: Column) -> SlicedWindow:
        """Filter rows. Window functions on the result reuse the slices and need no further shuffle."""
        return replace(self, sliced=self.sliced.where(condition), next_cut=None)

    def measure(self, **window_funcs: SlicedWindowFunction) -> SlicedWindow:
        """Add one column per window function."""
        carries = {name: self._known_carry(func) for name, func in window_funcs.items()}
        unresolved = {
            f"_carried_{name}": window_funcs[name]
            for name, carry in carries.items()
            if carry is None
        }
        df = self.sliced
        if unresolved:
            df = df.join(
                broadcast(self._carries(unresolved)), [self.key, SLICE_COLUMN], "left"
            )
        row_window = Window.partitionBy(self.key, SLICE_COLUMN).orderBy(*self.order)
        result_cols = {
            name: window_funcs[name].finish(
                col(f"_carried_{name}") if carry is None else carry, row_window
            )
            for name, carry in carries.items()
        }
        return replace(self, sliced=df.withColumns(result_cols).drop(*unresolved))

    def _known_carry(self, func: SlicedWindowFunction) -> Column | None:
        """Return the value carried from other slices, or None if computing it requires a pass over the data."""
        if not self.cut_count:
            return lit(None)
        if self.next_cut is not None and func.leads in self.order:
            return self.next_cut[func.leads]
        return None

    def _carries(self, funcs: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute the carried values: one row per slice of a split group, so at most two per boundary."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where(self.is_cut)
            .groupBy(self.key, SLICE_COLUMN)
            .agg(
                *[func.summarize(sort_key).alias(name) for name, func in funcs.items()]
            )
        )
        slice_window = Window.partitionBy(self.key).orderBy(SLICE_COLUMN)
        return summaries.withColumns(
            {name: func.carry(col(name), slice_window) for name, func in funcs.items()}
        )


def _filter_by_flag(df: DataFrame, only: str | None) -> DataFrame:
    return df.where(col(only)).drop(only) if only else df


def _compute_slice_boundaries(
    df: DataFrame, key: str, order: Sequence[str], only: str | None
) -> list[Row]:
    """Return sorted boundary rows (key and order columns) that split oversized groups into balanced slices."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    target_slices = min(
        MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )

    # The initial sample grows with the input, so it stays on the executors; only a fixed-size subsample is collected.
    initial_rate = min(1.0, SAMPLES_PER_SLICE / min_rows)
    with cached(
        _filter_by_flag(df.sample(fraction=initial_rate, seed=1), only).select(
            key, *order
        )
    ) as sample:
        estimated_rows = sample.count() / initial_rate
        if estimated_rows <= min_rows:
            return []
        rows_per_slice = max(min_rows, estimated_rows / target_slices)
        final_rate = min(initial_rate, SAMPLES_PER_SLICE / rows_per_slice)
        sampled_rows = sorted(
            sample.sample(fraction=final_rate / initial_rate, seed=2).collect()
        )

    stride = max(1, round(rows_per_slice * final_rate))
    groups = [
        list(group) for _, group in groupby(sampled_rows, key=lambda row: row[key])
    ]
    return [boundary for group in groups for boundary in group[stride::stride]]
