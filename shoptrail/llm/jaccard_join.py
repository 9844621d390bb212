"""Near-duplicate detection: an exact self-join of a corpus on the Jaccard similarity of word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
)

from shoptrail.llm.batches import Columns, map_partitions, slice_batches, extract_texts
from shoptrail.llm.identity import ROW_KEY_TYPE, lookup_rows_by_key, row_key
from shoptrail.llm.neighbourhoods import (
    find_neighbourhoods,
    find_hot_shingles,
    set_ids_to_tags,
)
from shoptrail.llm.shingle_sets import ShingleSets
from shoptrail.llm.voronoi import MAX_SETS_PER_TASK, join_regions
from shoptrail.operators.graph import connected_components
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import (
    limit_partitions,
    materialize,
    materialize_with_metric,
    releasing_shuffles,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8

_SET_METADATA_SCHEMA = f"row_key {ROW_KEY_TYPE}, set_id binary, tag long, n_shingles long, hot array<struct<shingle: long, holders: long>>"


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    task_sets: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its connected component's minimum id) and ``n_links``.

    Each text is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a shorter
    text is a single shingle. Two rows are linked if their Jaccard similarity is at least ``similarity``, compared
    using integer arithmetic. The result is exact except for 64-bit hash collisions. Identical sets are deduplicated
    before the join: :mod:`shoptrail.llm.neighbourhoods` assigns the initial regions and :mod:`shoptrail.llm.voronoi`
    finds all links within them, with at most ``task_sets`` sets from each side of the join per task.

    Null texts and texts without words have no links. Duplicate rows link to each other. Non-null ids take
    precedence, so ``component_id`` is null only if all ids in the component are. Other columns are dropped.
    """
    assignments = _assign_components(docs, shingle_words, similarity, task_sets)
    return assignments.select(
        "row_key.doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component, the one with the minimum id, preserving all columns."""
    assignments = _assign_components(docs, shingle_words, similarity, MAX_SETS_PER_TASK)
    return lookup_rows_by_key(
        docs, materialize(assignments.select(col("first").alias("row_key")).distinct())
    ).select("row.*")


def _assign_components(
    docs: DataFrame, shingle_words: int, similarity: float, task_sets: int
) -> DataFrame:
    """Return each row's ``row_key``, ``n_shingles``, ``n_links`` and ``first``, the key of its component's canonical row."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingles need at least one word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(10**6)
    min_row_key = min_by("row_key", struct(col("row_key.doc_id").isNull(), "row_key"))
    texts = docs.select("doc_id", "text")
    with releasing_shuffles(docs.sparkSession):
        metrics = array(count("*"), F.sum("n_shingles"))
        set_metadata, (row_count, total_shingles) = materialize_with_metric(
            _compute_set_metadata(texts, shingle_words), metrics
        )

        def materialize_sets(sets_df: DataFrame) -> DataFrame:
            return materialize(limit_partitions(sets_df, row_count))

        distinct_sets = materialize_sets(
            set_metadata.where(col("n_shingles") > 0)
            .groupBy("set_id", "tag")
            .agg(count("*").alias("copies"), min_row_key.alias("row_key"))
        )
        hot_shingles = set_metadata.select(inline("hot"))
        regions = find_neighbourhoods(
            texts.select("text"),
            hot_shingles,
            total_shingles or 0,
            shingle_words,
            threshold,
        )
        candidates = lookup_rows_by_key(
            texts, materialize_sets(distinct_sets.join(regions, "tag"))
        )
        links = join_regions(
            _with_shingles(candidates, shingle_words), threshold, task_sets
        )
        components = connected_components(
            links.select(col("set_id").alias("a"), col("root").alias("b"))
        )
        distinct_sets = materialize_sets(
            distinct_sets.join(
                components.withColumnRenamed("node", "set_id"), "set_id", "left"
            )
            .join(
                links.groupBy("set_id").agg(F.sum("links").alias("links")),
                "set_id",
                "left",
            )
            .select(
                "set_id",
                "row_key",
                coalesce("component", "set_id").alias("component"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
    canonical_keys = distinct_sets.groupBy("component").agg(min_row_key.alias("first"))
    assignments = lookup_join(
        distinct_sets.drop("row_key"), canonical_keys, ["component"]
    )
    return lookup_join(set_metadata, assignments, ["set_id"], "left").select(
        "row_key",
        "n_shingles",
        coalesce("first", "row_key").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _compute_set_metadata(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_metadata(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of_texts(extract_texts(batch), shingle_words)
            set_ids = sets.ids()
            yield {
                "row_key": batch["row_key"],
                "set_id": set_ids,
                "tag": set_ids_to_tags(set_ids),
                "n_shingles": sets.sizes,
                "hot": find_hot_shingles(sets),
            }

    return map_partitions(
        texts.select(row_key(), "text"), compute_metadata, _SET_METADATA_SCHEMA
    )


def _with_shingles(candidates: DataFrame, shingle_words: int) -> DataFrame:
    passthrough_columns = ("region", "set_id", "copies")

    def compute_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of_texts(extract_texts(batch), shingle_words)
            yield {name: batch[name] for name in passthrough_columns} | {
                "shingles": sets.to_column()
            }

    schema_ddl = "region long, set_id binary, copies long, shingles binary"
    return map_partitions(
        candidates.select(*passthrough_columns, "row.text"),
        compute_shingles,
        schema_ddl,
    )
