"""Test that sequence packing preserves every token and that local search improves on best-fit decreasing."""

from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import queries, word_cache
from shoptrail.llm.bin_search import best_fit_decreasing, improve_packing, pack_bins
from shoptrail.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from shoptrail.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    many_examples,
    generate_text,
)
from tests.support import data_folder

TOKENIZER_FILE = tokenizer_path(queries.PACKING_TOKENIZER)
FRAGMENTS = [
    "a",
    "'s",
    "7",
    "!",
    "é",
    "я",
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_FILE)


def ids_of(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def assert_gapless(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity


@many_examples
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_cache, "_CACHE_BYTES", 100)
        token_cache = word_cache.WordCache(
            lambda words: [ids_of(word) for word in words], ["<|endoftext|>"]
        )
        for _ in range(2):
            token_ids, word_offsets, text_offsets = token_cache.look_up(pa.array(texts))
            assert [
                part.tolist()
                for part in np.split(token_ids, word_offsets[text_offsets[1:-1]])
            ] == list(map(ids_of, texts))


@many_examples
@given(st.lists(st.integers(1, 30), max_size=40))
def test_local_search_preserves_items_and_never_reduces_sum_of_squared_loads(lengths):
    def compute_loads(bins):
        return np.array([sum(lengths[item] for item in items) for items in bins])

    for initial_bins in (
        best_fit_decreasing(lengths, 30),
        [[item] for item in range(len(lengths))],
    ):
        bins = improve_packing(initial_bins, lengths, 30)
        assert sorted(item for items in bins for item in items) == list(
            range(len(lengths))
        )
        assert all(0 < load <= 30 for load in compute_loads(bins)) and sum(
            compute_loads(bins) ** 2
        ) >= sum(compute_loads(initial_bins) ** 2)


def test_local_search_uses_fewer_bins_than_best_fit():
    assert (
        len(best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)),
        len(pack_bins([4, 4, 3, 3, 3, 3], 10)),
    ) == (3, 2)
    rng = Random(1)
    lengths = [rng.randint(400, 900) for _ in range(2000)]
    lower_bound = sum(lengths) / 2048
    assert len(pack_bins(lengths, 2048)) - lower_bound < 0.5 * (
        len(best_fit_decreasing(lengths, 2048)) - lower_bound
    )


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_text(n, n) for n in range(30)),
    ]
    packed_df = pack_documents(
        make_documents_df(spark, texts), TOKENIZER_FILE, capacity=64
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert_gapless(pieces, 64)
    unpacked = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(unpacked[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        unpacked[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert list(unpacked.values()) == [[*ids_of(text), 0] for text in texts]


def test_skewed_doc_id_is_distributed_across_groups_without_losing_pieces(strained):
    columns = [
        "if(id % 3 = 0, null, id) AS doc_id",
        "0 AS piece",
        "id % 40 + 1 AS length",
    ]
    pieces_df = strained.range(3000).selectExpr(*columns)
    assigned_pieces = assign_pieces_to_sequences(
        pieces_df, capacity=100, group_pieces=300
    ).collect()
    assert_gapless(assigned_pieces, 100)
    assert (
        len(assigned_pieces) == 3000
        and len({piece.sequence_id for piece in assigned_pieces}) <= 615 + 10
    )
    assert (
        len(
            {
                piece.sequence_id % 10
                for piece in assigned_pieces
                if piece.doc_id is None
            }
        )
        == 10
    )


def test_query_packs_sample_corpus_into_minimum_number_of_sequences(spark):
    data_dir = data_folder("sf0.001")
    token_ids_by_doc = {
        doc.doc_id: [*ids_of(doc.text), 0]
        for doc in queries.read_corpus_table(spark, data_dir, "documents").collect()
    }
    pieces = queries.packed_sequences(spark, data_dir).collect()
    assert_gapless(pieces, 2048)
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4"
            )
        )
    total_tokens = sum(map(len, token_ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) == -(-total_tokens // 2048)
