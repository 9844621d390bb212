"""Exact Jaccard similarity join using recursive Voronoi partitioning.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008), and Silva et al., "MapReduce-Based
Similarity Join for Metric Spaces" (2012). Pivots partition a region into cells. By the triangle inequality, a set
can match one in another cell only if it lies in a window along that cell's boundary, so only those sets are
replicated. Each candidate pair is assigned to exactly one region. Spark splits regions until they fit in a task,
and each task keeps splitting locally until the regions are small enough for pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shoptrail.llm.batches import Columns, map_groups
from shoptrail.llm.shingle_sets import ShingleSets
from shoptrail.llm.words import mix64
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import limit_partitions, materialize, materialize_with_metric

# Per-task limits, applied to each side of a region.
MAX_SETS_PER_TASK = 512
MAX_SHINGLES_PER_TASK = 1 << 19

_LEAF_SETS = 32
_MIN_PIVOTS, _MAX_PIVOTS = 4, 16
_ROUNDING_TOLERANCE = 1e-9

_REGION_SCHEMA = "region long, role int, set_id binary, copies long, shingles binary"
_LINK_SCHEMA = "set_id binary, root binary, links long"


class Role(IntEnum):
    """The role of a set within a region."""

    MEMBER = 0  # Compared with the other members (self-join)
    HOST = 1  # Compared with the GUEST sets
    GUEST = 2
    CORE = 3  # Within half the radius of a pivot, so it matches every set in that core without a comparison
    PIVOT = 4


Region = dict[Role, np.ndarray]


def join_regions(
    sets: DataFrame, similarity: Fraction, max_sets: int = MAX_SETS_PER_TASK
) -> DataFrame:
    """Run a similarity self-join within each ``region`` of distinct sets (``set_id``, ``copies``, ``shingles``).

    Matches are aggregated rather than returned as pairs. The (``set_id``, ``root``) edges have the same connected
    components as the full similarity graph, and a set's ``links`` sum to the ``copies`` of all other sets it matches.
    """
    rows = sets.select(
        "region", lit(Role.MEMBER.value).alias("role"), "set_id", "copies", "shingles"
    )
    is_core = col("role") == Role.CORE.value
    finalized = []
    while True:
        rows, row_count = materialize_with_metric(rows, count("*"))
        oversized = limit_partitions(
            _find_oversized_regions(rows.where(~is_core), max_sets), row_count
        )
        oversized, num_oversized = materialize_with_metric(oversized, count("*"))
        if not num_oversized:
            break
        finalized.append(lookup_join(rows, oversized, ["region"], "left_anti"))
        rows = _split_oversized_regions(
            lookup_join(rows, oversized, ["region"]), float(1 - similarity)
        )
    rows = reduce(DataFrame.unionByName, finalized, rows)
    joined = map_groups(
        rows.where(~is_core),
        ["region"],
        partial(_join_in_task, similarity=similarity),
        _LINK_SCHEMA,
    )
    return materialize(joined.unionByName(_count_core_links(rows.where(is_core))))


def split_region(
    sets: ShingleSets,
    region: Region,
    side: Role,
    pivots: np.ndarray,
    radius: float,
    seeds: np.ndarray,
) -> Iterator[Region]:
    """Partition one side of a region into cells and pair each cell with the sets in its boundary window.

    Each set uses its seed to pick a pivot at most ``radius`` further away than its nearest one, which spreads
    equidistant sets evenly. For any matching set, that pivot is at most ``3 * radius`` further away than its own
    nearest one, which defines the window. The sequence of output regions is deterministic for the same pivots.
    """
    rows = np.concatenate(list(region.values()))
    on_side = np.repeat(
        [role == side for role in region], [len(part) for part in region.values()]
    )
    distances = sets.distances(rows, pivots)
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    priorities = mix64(seeds[rows, None] + np.arange(len(pivots), dtype=np.uint64)) | 1
    cells = np.argmax(priorities * (excess_distances <= radius), axis=1) + len(pivots)
    if side == Role.MEMBER:
        in_core = distances <= radius / 2 - _ROUNDING_TOLERANCE
        cells = np.where(in_core.any(axis=1), in_core.argmax(axis=1), cells)
    for cell in range(2 * len(pivots)):
        cell_rows = rows[on_side & (cells == cell)]
        in_window = (
            excess_distances[:, cell % len(pivots)] <= 3 * radius + _ROUNDING_TOLERANCE
        )
        if side == Role.MEMBER:
            yield {Role.CORE if cell < len(pivots) else Role.MEMBER: cell_rows}
        yield {
            Role.HOST: cell_rows,
            Role.GUEST: rows[
                in_window & (cells > cell if side == Role.MEMBER else ~on_side)
            ],
        }


def build_adjacency_matrix(
    sets: ShingleSets, region: Region, similarity: Fraction
) -> np.ndarray:
    """Return the region's matching pairs as a symmetric adjacency matrix over all sets."""
    adjacency = np.zeros((len(sets.sizes),) * 2, bool)
    rng = np.random.default_rng(0)
    stack = [region]
    while stack:
        region = stack.pop()
        roles_by_size = sorted(region, key=lambda role: len(region[role]))
        smaller = region[roles_by_size[0]]
        larger = region[roles_by_size[-1]]
        if not len(smaller) or Role.CORE in region:
            adjacency[np.ix_(larger, smaller)] = True
        elif len(larger) * len(smaller) <= _LEAF_SETS**2:
            intersection, union = sets.overlaps(larger, smaller)
            adjacency[np.ix_(larger, smaller)] = (
                intersection * similarity.denominator >= union * similarity.numerator
            )
        else:
            pivots = rng.choice(larger, _MIN_PIVOTS, replace=False)
            seeds = rng.bit_generator.random_raw(len(adjacency))
            stack += split_region(
                sets, region, roles_by_size[-1], pivots, float(1 - similarity), seeds
            )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _find_oversized_regions(rows: DataFrame, max_sets: int) -> DataFrame:
    """Return regions too large for one task, each with its most loaded ``side`` and its ``sets`` and ``load``."""
    load = greatest(
        count("*") / max_sets,
        F.sum(octet_length("shingles")) / (8 * MAX_SHINGLES_PER_TASK),
    )
    return (
        rows.groupBy("region", col("role").alias("side"))
        .agg(load.alias("load"), count("*").alias("sets"))
        .where((col("load") > 1) & (col("sets") > _MIN_PIVOTS))
        .groupBy("region")
        .agg(F.max(struct("load", "sets", "side")).alias("heavier"))
        .select("region", "heavier.*")
    )


def _split_oversized_regions(rows: DataFrame, radius: float) -> DataFrame:
    """Split each region, processing it in task-sized chunks and replicating its pivots to every chunk."""
    rows = rows.withColumns(
        {"ticket": xxhash64("region", "set_id"), "chunks": ceil(4 * col("load"))}
    )
    is_pivot_candidate = pmod("ticket", col("sets")) < 4 * _MAX_PIVOTS
    num_pivots = least(
        greatest(ceil(2 * col("load")), lit(_MIN_PIVOTS)), lit(_MAX_PIVOTS)
    )
    pivots = (
        rows.where((col("role") == col("side")) & is_pivot_candidate)
        .withColumn(
            "place", row_number().over(Window.partitionBy("region").orderBy("ticket"))
        )
        .where(col("place") <= num_pivots)
        .drop("place")
        .withColumn("role", lit(Role.PIVOT.value))
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
    )
    chunked = rows.withColumn("chunk", pmod("ticket", col("chunks"))).unionByName(
        pivots
    )
    return map_groups(
        chunked,
        ["region", "chunk"],
        partial(_split_chunk, radius=radius),
        _REGION_SCHEMA,
    )


def _split_chunk(chunk: pa.Table, radius: float) -> Columns:
    chunk = chunk.sort_by("set_id")
    roles = chunk["role"].to_numpy()
    side = Role(chunk["side"][0].as_py())
    region = {role: np.flatnonzero(roles == role) for role in Role}
    pivots = region.pop(Role.PIVOT)
    sets = ShingleSets.of_column(chunk["shingles"])
    seeds = chunk["ticket"].to_numpy().view(np.uint64)
    assignments = [
        (subregion_id, role, row)
        for subregion_id, subregion in enumerate(
            split_region(sets, region, side, pivots, radius, seeds), start=1
        )
        for role, rows in subregion.items()
        for row in rows
    ]
    subregion_ids, new_roles, rows = np.array(assignments, np.int64).reshape(-1, 3).T
    return {
        "region": mix64(
            chunk["region"][0].as_py() ^ mix64(subregion_ids).view(np.int64)
        ),
        "role": new_roles,
        **{name: chunk[name].take(rows) for name in ("set_id", "copies", "shingles")},
    }


def _join_in_task(group: pa.Table, similarity: Fraction) -> Columns:
    group = group.sort_by("set_id")
    roles = group["role"].to_numpy()
    region = {Role(role): np.flatnonzero(roles == role) for role in np.unique(roles)}
    if Role.MEMBER not in region and len(region) < 2:
        return {"set_id": [], "root": [], "links": []}
    adjacency = build_adjacency_matrix(
        ShingleSets.of_column(group["shingles"]), region, similarity
    )
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    return {
        "set_id": group["set_id"].take(matched_rows),
        "root": group["set_id"].take(_find_component_roots(adjacency)[matched_rows]),
        "links": adjacency[matched_rows] @ group["copies"].to_numpy(),
    }


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("region").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("total")
    )
    link_count = col("total") - col("copies")
    return lookup_join(cores, totals, ["region"]).select(
        "set_id", "root", link_count.alias("links")
    )
