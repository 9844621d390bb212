"""Session co-occurrence counts for product pairs, without shuffling or materializing all pairs.

The number of pairs in a trail (one session's clicks in one category) is quadratic in its clicks, so clicks are
shuffled instead. Each is replicated to the blocks of products clicked around the same time, and each block's
task counts the pairs for its own products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sequence

from shoptrail.functions.numbers import floor_div
from shoptrail.functions.times import DAY_SECONDS
from shoptrail.operators.joins import shuffle_join
from shoptrail.shipping import ship_package

COMPARISON_WINDOW_SECONDS = 600
SLOTS_PER_DAY = DAY_SECONDS // COMPARISON_WINDOW_SECONDS

# Approximate number of pairs a task generates per batch. One product's pairs are never split and may exceed this.
PAIRS_AT_ONCE = 250_000


def find_top_comparisons(
    clicks: DataFrame, products: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Return same-category product pairs with ``sessions``, the number of trails that click both within the window.

    ``clicks`` has ``trail``, ``second`` and ``product_id``; ``products`` has ``category``, ``block`` and ``share``.
    Among a product's neighbours tied on sessions, only the ``count`` with the largest share (``prior``) can rank
    in its top ``count``. Only those are returned, and their ``partners`` sum to the number of pairs before pruning.
    """
    schema = "product_id bigint, similar_product_id bigint, prior double, sessions bigint, partners bigint"

    def count_block_pairs(block: pa.Table) -> pa.Table:
        return pa.concat_tables(_compare_block(block, count))

    ship_package(clicks.sparkSession)
    blocks = _clicks_by_block(clicks, products).repartition(
        num_partitions, "category", "block"
    )
    return blocks.groupBy("category", "block").applyInArrow(count_block_pairs, schema)


def _clicks_by_block(clicks: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate clicks by trail, product and ten-minute slot.

    Each row is replicated to every block that the trail clicked in the same or an adjacent slot.
    """
    slots = (
        clicks.where(col("second").isNotNull())
        .groupBy(
            "trail",
            floor_div(col("second"), COMPARISON_WINDOW_SECONDS).alias("slot"),
            "product_id",
        )
        .agg(
            F.min("second").alias("first"),
            (F.max("second") - F.min("second")).alias("length"),
        )
    )
    # Partition by day to limit skew from hot trails. A day's last slot is also copied to the next day;
    # duplicate clicks are only counted once.
    days = sequence(
        floor_div(col("slot"), SLOTS_PER_DAY), floor_div(col("slot") + 1, SLOTS_PER_DAY)
    )
    adjacent_slots = (
        Window.partitionBy("trail", "category", "day")
        .orderBy("slot")
        .rangeBetween(-1, 1)
    )
    return (
        shuffle_join(
            slots,
            products.select("product_id", "category", "share", "block"),
            ["product_id"],
        )
        .withColumn("day", explode(days))
        .withColumn("blocks", collect_set("block").over(adjacent_slots))
        .withColumn("wanted_by", explode("blocks"))
        .withColumns(
            {"is_own": col("wanted_by") == col("block"), "block": col("wanted_by")}
        )
        .select(
            "category",
            "block",
            "trail",
            "first",
            "length",
            "product_id",
            "share",
            "is_own",
        )
    )


def _compare_block(block: pa.Table, count: int) -> Iterator[pa.Table]:
    """Yield the top co-occurring pairs for the products assigned to this block, in batches."""
    columns = ("trail", "first", "length", "product_id", "share", "is_own")
    time_order = np.lexsort((block["first"].to_numpy(), block["trail"].to_numpy()))
    trail, first_ts, duration, product_id, share, is_own = (
        block[name].to_numpy()[time_order] for name in columns
    )

    # Index products by descending share.
    ids, first_idx, product = np.unique(
        product_id, return_index=True, return_inverse=True
    )
    share_order = np.argsort(-share[first_idx], kind="stable")
    ids = ids[share_order]
    shares = share[first_idx][share_order]
    product = np.argsort(share_order)[product]

    # Put all trails on one timeline. Trail boundaries and long pauses become gaps just too wide for a window to span.
    gaps = np.where(
        _flag_run_starts(trail),
        2 * COMPARISON_WINDOW_SECONDS,
        np.diff(first_ts, prepend=0),
    )
    timeline = np.cumsum(np.minimum(gaps, 2 * COMPARISON_WINDOW_SECONDS))
    window_end = timeline + duration + COMPARISON_WINDOW_SECONDS
    starts = np.searchsorted(np.maximum.accumulate(window_end), timeline)
    sizes = np.searchsorted(timeline, window_end, side="right") - starts

    own_rows = np.flatnonzero(is_own)
    own_rows = own_rows[np.argsort(product[own_rows], kind="stable")]
    product_starts = np.flatnonzero(_flag_run_starts(product[own_rows]))
    pair_offsets = np.cumsum(sizes[own_rows]) - sizes[own_rows]
    for rows in np.split(
        own_rows,
        product_starts[_flag_run_starts(pair_offsets[product_starts] // PAIRS_AT_ONCE)][
            1:
        ],
    ):
        size = sizes[rows]
        is_group_start = _flag_run_starts(product[rows]) | _flag_run_starts(trail[rows])
        candidates = np.repeat(starts[rows], size) + _positions_in_groups(size)
        is_pair = (window_end[candidates] >= np.repeat(timeline[rows], size)) & (
            product[candidates] != np.repeat(product[rows], size)
        )
        # A group is one trail's clicks on one product. Deduplicate so that it counts once per neighbour.
        pair_keys = np.sort(
            (
                np.repeat(np.cumsum(is_group_start) - 1, size) * len(ids)
                + product[candidates]
            )[is_pair]
        )
        group, target = np.divmod(pair_keys[_flag_run_starts(pair_keys)], len(ids))
        pairs, sessions = np.unique(
            product[rows[is_group_start]][group] * len(ids) + target, return_counts=True
        )
        source, target = np.divmod(pairs, len(ids))
        top_idx, pair_counts = _select_top_pairs(source, sessions, count)
        yield pa.table(
            [
                ids[source[top_idx]],
                ids[target[top_idx]],
                shares[target[top_idx]],
                sessions[top_idx],
                pair_counts,
            ],
            names=["product_id", "similar_product_id", "prior", "sessions", "partners"],
        )


def _select_top_pairs(
    product: np.ndarray, sessions: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first ``count`` pairs per (product, sessions), and how many pairs each represents."""
    order = np.lexsort((sessions, product))
    starts = np.flatnonzero(
        _flag_run_starts(product[order]) | _flag_run_starts(sessions[order])
    )
    sizes = np.diff(starts, append=len(order))
    capped_sizes = np.minimum(sizes, count)
    ranks = _positions_in_groups(capped_sizes)
    return order[np.repeat(starts, capped_sizes) + ranks], 1 + np.repeat(
        sizes - capped_sizes, capped_sizes
    ) * (ranks == 0)


def _flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
