"""Pack tokenized documents into as few training sequences as possible, splitting only those longer than a sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    slice_batches,
    extract_texts,
)
from shoptrail.llm.bin_search import pack_bins
from shoptrail.llm.ragged import lengths_to_offsets, offsets_to_row_ids, to_binary
from shoptrail.llm.tokenizer_files import broadcast_tokenizer_definition, load_tokenizer
from shoptrail.llm.word_cache import LOOKUP_BYTES, WordCache
from shoptrail.operators.joins import size_aware_join
from shoptrail.scratch import materialize_with_metric

SEQUENCE_TOKENS = 2048

# Target number of pieces per bin-packing group. Packing groups independently wastes less than one sequence each.
GROUP_PIECES = 16_384

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize with :func:`split_into_pieces` and pack with :func:`assign_pieces_to_sequences`, keeping token ids."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Encode each text with byte-level BPE, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
    (little-endian uint32). Only a document's first piece can be shorter than ``capacity``. A null or empty text
    yields one piece containing the EOS id. Duplicate rows each produce their own pieces. Other columns are dropped.
    """
    definition_broadcast = broadcast_tokenizer_definition(
        docs.sparkSession, tokenizer_file
    )

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text", LOOKUP_BYTES):
            ids, word_offsets, text_offsets = _build_token_id_cache(
                definition_broadcast.value
            ).look_up(extract_texts(batch))
            ids = np.insert(ids, word_offsets[text_offsets[1:]], eos_id)
            doc_lengths = np.diff(word_offsets[text_offsets]) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            row_ids = offsets_to_row_ids(piece_offsets)
            piece_indices = np.arange(len(row_ids)) - piece_offsets[row_ids]
            ends = (doc_lengths[row_ids] - 1) % capacity + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            yield {
                "doc_id": batch["doc_id"].take(row_ids),
                "piece": piece_indices,
                "start": ends - lengths,
                "length": lengths,
                "token_ids": to_binary(ids.astype("<u4"), lengths_to_offsets(lengths)),
            }

    return map_partitions(
        docs.select("doc_id", "text"), tokenize_and_split, _PIECES_SCHEMA
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into groups of about ``group_pieces``, each a representative sample of the lengths,
    and every group is packed by :mod:`shoptrail.llm.bin_search`. Ties are broken by id, so the result does not
    depend on row order. Other columns are carried through the single shuffle; drop those you do not need first.
    """
    pieces, metrics = materialize_with_metric(
        pieces.drop("sequence_id", "offset"),
        array(count("*"), count_if(col("length") > capacity)),
    )
    num_pieces, num_oversized = metrics
    if num_oversized:
        raise ValueError(
            f"{num_oversized} pieces are longer than a sequence of {capacity} tokens"
        )

    def pack_group(group: pa.Table) -> Columns:
        rows = group["row"].combine_chunks()
        sort_keys = pa.table(
            {name: rows.field(name) for name in ("doc_id", "piece", "length")}
        )
        rows = rows.take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        lengths = rows.field("length").to_numpy()
        bins = pack_bins(lengths.tolist(), capacity)
        order = np.concatenate(bins)
        bin_offsets = lengths_to_offsets(np.array([len(items) for items in bins]))
        bin_ids = offsets_to_row_ids(bin_offsets)
        token_offsets = lengths_to_offsets(lengths[order])
        return {
            "row": rows.take(order),
            "sequence_id": group["group"][0].as_py()
            + bin_ids * group["groups"][0].as_py(),
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
        }

    output_schema = (
        f"row struct<{pieces.schema.toDDL()}>, sequence_id long, offset long"
    )
    packed_df = map_groups(
        _assign_groups(pieces, num_pieces, group_pieces),
        ["group"],
        pack_group,
        output_schema,
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus its pieces' ``doc_ids`` and ``offsets`` for masking."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_groups(
    materialized_pieces: DataFrame, num_pieces: int, group_pieces: int
) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``group`` and the total number of ``groups``.

    A group skewed by duplicate ids is redistributed across all groups by hashing the materialized row positions.
    """
    num_groups = max(-(-num_pieces // group_pieces), 1)
    hashed_df = materialized_pieces.select(
        struct("*").alias("row"),
        pmod(xxhash64("doc_id", "piece"), lit(num_groups)).alias("by_id"),
        pmod(xxhash64(monotonically_increasing_id()), lit(num_groups)).alias(
            "by_place"
        ),
    )
    skew_flags_df = hashed_df.groupBy("by_id").agg(
        (count("*") > 2 * group_pieces).alias("crowded")
    )
    group_id = when(col("crowded"), col("by_place")).otherwise(col("by_id"))
    return size_aware_join(hashed_df, skew_flags_df, num_groups, ["by_id"]).select(
        "row", group_id.alias("group"), lit(num_groups).alias("groups")
    )


@lru_cache(maxsize=1)
def _build_token_id_cache(definition: str) -> WordCache:
    tokenizer = load_tokenizer(definition)

    def encode(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return WordCache(
        encode,
        [token.content for token in tokenizer.get_added_tokens_decoder().values()],
    )
