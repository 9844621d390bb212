"""Lossless blocking for a Jaccard similarity join: partition sets into neighbourhoods without separating any match.

Unrelated texts are all at a distance of almost 1 from each other and from any pivot, so pivot-based pruning
is ineffective on them. However, two matching sets must share one of their rarest shingles (prefix filtering;
Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). Sets connected through these shingles form
a neighbourhood, within which distances vary enough for pivots to work. No pairs are enumerated or compared here.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from shoptrail.llm.batches import (
    ROW_BYTES,
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
    extract_texts,
)
from shoptrail.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    run_offsets,
    to_binary,
)
from shoptrail.llm.shingle_sets import ShingleSets
from shoptrail.llm.words import mix64
from shoptrail.operators.graph import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import materialize
from shoptrail.session import get_shuffle_partitions

# Target number of shingles per bucket. A task counts one bucket at a time.
BUCKET_SHINGLES = 1 << 21

# Texts are processed in blocks small enough for a 16-bit set index. Only that index is shuffled with each shingle.
_BLOCK_BYTES = ROW_BYTES << 16

# A shingle is hot if it occurs in this many texts of a batch and those occurrences reach this fraction of all
# shingles. The hottest are broadcast to avoid bucket skew; any beyond the limit are counted like other shingles.
_HOT_DOC_FREQUENCY = 8
_MIN_HOT_SHARE = 1e-7
MAX_HOT_SHINGLES = 100_000

# A shingle's sort key stores its log-scaled frequency from this bit upward. Hot shingles sort last.
_LEVEL_SHIFT = 56
_HOT_LEVEL = 127

_PACKED_BUCKET_SCHEMA = (
    "bucket long, block long, holders binary, keys binary, tags binary, sizes binary"
)


def set_ids_to_tags(set_ids: list[bytes]) -> np.ndarray:
    """Truncate each set id to its first 64 bits, which is enough to look up its neighbourhood."""
    return np.frombuffer(b"".join(set_ids), np.int64)[::2]


def find_hot_shingles(sets: ShingleSets) -> pa.Array:
    """Return an ``array<struct<shingle, holders>>`` column with the batch's hot shingles in its last row."""
    shingles, doc_frequencies = np.unique(
        sets.shingles.view(np.int64), return_counts=True
    )
    is_hot = doc_frequencies >= _HOT_DOC_FREQUENCY
    entries = pa.StructArray.from_arrays(
        [shingles[is_hot], doc_frequencies[is_hot]], ["shingle", "holders"]
    )
    return pa.ListArray.from_arrays([0] * len(sets.sizes) + [len(entries)], entries)


def find_neighbourhoods(
    texts: DataFrame,
    hot_shingles: DataFrame,
    total_shingles: int,
    shingle_words: int,
    similarity: Fraction,
) -> DataFrame:
    """Return each candidate set's ``tag`` and ``region``; ``hot_shingles`` comes from :func:`find_hot_shingles`."""
    spark = texts.sparkSession
    hottest = (
        hot_shingles.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .where(col("holders") >= _MIN_HOT_SHARE * total_shingles)
        .orderBy(desc("holders"), "shingle")
    )
    hottest_bc = spark.sparkContext.broadcast(
        hottest.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy()[::-1]
    )
    n_buckets = max(
        -(-total_shingles // BUCKET_SHINGLES), get_shuffle_partitions(spark)
    )

    def pack_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        hot_index = pd.Index(hottest_bc.value)
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(
            slice_batches(batches, "text", _BLOCK_BYTES), first_block
        ):
            yield from _pack_buckets(
                ShingleSets.of_texts(extract_texts(batch), shingle_words),
                block,
                hot_index,
                n_buckets,
            )

    # Sorting keeps block boundaries deterministic across task retries and co-locates duplicate texts.
    packed = map_partitions(
        texts.sortWithinPartitions(xxhash64("text")),
        pack_shingles,
        _PACKED_BUCKET_SCHEMA,
    )
    shared_shingles = map_groups(
        packed,
        ["bucket"],
        _drop_singleton_shingles,
        f"{_PACKED_BUCKET_SCHEMA}, levels binary",
    )
    select_prefixes = partial(_select_prefix_shingles, similarity=similarity)
    prefixes = materialize(
        map_groups(
            shared_shingles, ["block"], select_prefixes, "tag long, shingle long"
        )
    )
    min_tags = prefixes.groupBy("shingle").agg(F.min("tag").alias("b"))
    edges = lookup_join(prefixes, min_tags, ["shingle"]).select(
        col("tag").alias("a"), "b"
    )
    return connected_components(edges).select(
        col("node").alias("tag"), col("component").alias("region")
    )


def _pack_buckets(
    sets: ShingleSets, block: int, hot_index: pd.Index, n_buckets: int
) -> Iterator[Columns]:
    """Pack a block's distinct sets into one row per bucket: 32-bit shingle ``keys`` and set indices (``holders``).

    A key collision can only enlarge a neighbourhood. An extra header row, in a negative bucket, is excluded from
    counting: it holds the ranks of the block's hot shingles, and the ``tags`` and ``sizes`` of its sets.
    """
    tags, first_indices = np.unique(set_ids_to_tags(sets.ids()), return_index=True)
    sizes = sets.sizes[first_indices]
    set_indices = np.repeat(np.arange(len(tags), dtype=np.uint16), sizes)
    shingles = sets.shingles[concat_ranges(sets.bounds[first_indices], sizes)].view(
        np.int64
    )
    hot_ranks = hot_index.get_indexer(shingles).astype(np.int32)
    is_hot = hot_ranks >= 0
    header = {
        "holders": set_indices[is_hot],
        "keys": hot_ranks[is_hot],
        "tags": tags,
        "sizes": sizes,
    }
    yield {
        "bucket": [-1 - block],
        "block": [block],
        **{name: [values.tobytes()] for name, values in header.items()},
    }

    set_indices = set_indices[~is_hot]
    shingles = shingles[~is_hot]
    bucket_ids = (shingles & 0xFFFFFFFF) * n_buckets >> 32
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    offsets = run_offsets(bucket_ids[order])
    yield {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "block": np.full(len(offsets) - 1, block),
        "holders": to_binary(set_indices[order], offsets),
        "keys": to_binary((shingles[order] >> 32).astype(np.uint32), offsets),
        **dict.fromkeys(("tags", "sizes"), [b""] * (len(offsets) - 1)),
    }


def _drop_singleton_shingles(packed: pa.Table) -> Columns:
    """Drop shingles that occur only once in a bucket, and add log-scaled frequency ``levels`` for the rest."""
    keys, offsets = from_binary(packed["keys"], np.uint32)
    if packed["bucket"][0].as_py() < 0:
        shared_indices = np.arange(len(keys))
        levels = np.full(len(keys), _HOT_LEVEL)
    else:
        codes, _ = pd.factorize(keys)
        counts = np.bincount(codes)[codes]
        shared_indices = np.flatnonzero(counts > 1)
        levels = np.minimum(4 * np.log2(counts[shared_indices]), _HOT_LEVEL - 1)
    arrays = {
        "holders": from_binary(packed["holders"], np.uint16)[0][shared_indices],
        "keys": keys[shared_indices],
    }
    arrays["levels"] = levels.astype(np.uint8)
    offsets = np.searchsorted(shared_indices, offsets)
    return dict(zip(packed.column_names, packed.columns)) | {
        name: to_binary(arrays[name], offsets) for name in arrays
    }


def _select_prefix_shingles(packed: pa.Table, similarity: Fraction) -> Columns:
    """Return the non-singleton prefix shingles of a block's sets, each combined with a size band.

    A set's prefix is its shingles sorted rarest first, minus the last ``min_overlap - 1``, where ``min_overlap`` is
    the overlap any match requires. Size bands stop a chance shingle from linking texts whose lengths rule out a match.
    """
    tags, sizes = (from_binary(packed[name], np.int64)[0] for name in ("tags", "sizes"))
    set_indices, offsets = from_binary(packed["holders"], np.uint16)
    sort_keys = (
        from_binary(packed["levels"], np.uint8)[0].astype(np.int64) << _LEVEL_SHIFT
    )
    sort_keys |= from_binary(packed["keys"], np.uint32)[0].astype(np.int64) << 24
    sort_keys |= np.repeat(
        np.maximum(packed["bucket"].to_numpy(), 0) % (1 << 24), np.diff(offsets)
    )
    min_overlap = -(-sizes * similarity.numerator // similarity.denominator)
    shared_counts = np.bincount(set_indices, minlength=len(tags))
    prefix_sizes = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
    candidates = np.flatnonzero(prefix_sizes[set_indices])
    ordered_keys = sort_keys[candidates][
        np.lexsort((sort_keys[candidates], set_indices[candidates]))
    ]
    prefixes = ordered_keys[
        concat_ranges(
            lengths_to_offsets(shared_counts * (prefix_sizes > 0))[:-1], prefix_sizes
        )
    ]
    lower, upper = (
        np.repeat(band, prefix_sizes) for band in _size_bands(sizes, similarity)
    )
    tags = np.repeat(tags, prefix_sizes)
    spans_bands = lower != upper
    return {
        "tag": np.r_[tags, tags[spans_bands]],
        "shingle": np.r_[prefixes ^ lower, (prefixes ^ upper)[spans_bands]],
    }


def _size_bands(sizes: np.ndarray, similarity: Fraction) -> list[np.ndarray]:
    """Hash the size band of each set and of its largest possible match, which is in the same band or the next."""
    band_width = np.log(1.1 / float(similarity))
    max_match_sizes = sizes * similarity.denominator // similarity.numerator
    return [
        mix64(np.log(np.maximum(size, 1)) // band_width).view(np.int64)
        for size in (sizes, max_match_sizes)
    ]
