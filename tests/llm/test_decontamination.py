"""Test SimHash and the Hamming index against brute force, and contamination detection on injected leaks."""

from __future__ import annotations

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.decontamination import ContaminationConfig, flag_contamination
from shoptrail.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text
from tests.support import data_folder


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("sizes", [[1, 15, 255], [7, 319]])
def test_window_fingerprints_match_bitwise_majority(sizes):
    shingles = np.random.default_rng(0).bit_generator.random_raw(9000)
    shingles[100:500] = 2**64 - 1
    prefix_sums = np.cumsum(
        np.unpackbits(np.r_[np.uint64(0), shingles].view(np.uint8)).reshape(-1, 64),
        axis=0,
    )
    for size in sizes:
        chunks = [
            chunk
            for window_size, _, chunk in window_fingerprints(shingles, sizes)
            if window_size == size
        ]
        majority = 2 * (prefix_sums[size:] - prefix_sums[:-size]) > size
        assert np.array_equal(
            np.concatenate(chunks), np.packbits(majority).view(np.uint64)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.bit_generator.random_raw(300)
    flip_masks = np.packbits(rng.random((6000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.tile(fingerprints, 20) ^ flip_masks
    expected_pairs = np.argwhere(
        np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
    )
    assert HammingIndex(fingerprints, radius).neighbours(probes) == set(
        map(tuple, expected_pairs.tolist())
    )


@pytest.mark.parametrize("block_shingles", [10**6, 1000])
def test_detects_verbatim_items_of_any_length_at_correct_offsets(
    strained, block_shingles
):
    items = [generate_text(size, size) for size in (*range(6, 60), 300)]
    texts = [
        f"{generate_text(900 + n, n)} «{item.upper()}»! {generate_text(800 + n, n % 3)}"
        for n, item in enumerate(items)
    ]
    fragments = [
        " ".join(items[40].split()[:15]),
        " ".join(items[40].split()[15:30]),
        " ".join(items[40].split()[30:]),
    ]
    docs = make_documents_df(
        strained,
        [
            *texts,
            *fragments,
            f"{generate_text(1, 30_000)} {items[3]} {items[9]} {items[3]}",
        ],
    )
    benchmark = make_benchmark_df(strained, [*items, None, "", "ka lo"])
    flagged = flag_contamination(
        docs,
        benchmark.union(benchmark),
        ContaminationConfig(block_shingles=block_shingles),
    )
    actual = [
        [tuple(match) for match in row.matches]
        for row in flagged.orderBy("doc_id").collect()
    ]
    assert actual[: len(items)] == [
        [(1.0, n, n, len(item.split()))] for n, item in enumerate(items)
    ]
    assert actual[len(items) :] == [
        [],
        [],
        [],
        [(1.0, 9, 30_009, 15), (1.0, 3, 30_000, 9)],
    ]


def test_detects_most_edited_items_and_ignores_shared_prefix(spark):
    prefix = generate_text(999, 34)
    items = [generate_text(n, 40) for n in range(100)] + [
        f"{prefix} {generate_text(500 + n, 6)}" for n in range(100)
    ]
    texts = [
        f"{generate_text(200 + n)} {replace_random_words(items[n], 1, n)} {generate_text(300 + n)}"
        for n in range(100)
    ]
    flagged = flag_contamination(
        make_documents_df(spark, [*texts, f"{prefix} {generate_text(700)}"]),
        make_benchmark_df(spark, items),
    )
    matches = (
        flagged.where("contaminated").selectExpr("doc_id", "inline(matches)").collect()
    )
    assert len(matches) >= 95
    assert all(
        match.item_id == match.doc_id and 0.85 < match.similarity < 1
        for match in matches
    )


def test_detects_all_edited_items_meeting_similarity_threshold(spark):
    sizes_and_edits = [(15, 1), (20, 2), (30, 3), (40, 4)] * 30
    items = [generate_text(n, size) for n, (size, _) in enumerate(sizes_and_edits)]
    leaks = [
        replace_random_words(items[n], num_edits, n)
        for n, (_, num_edits) in enumerate(sizes_and_edits)
    ]
    texts = [
        f"{generate_text(200 + n, n % 7)} {leak} {generate_text(400 + n, n % 5)}"
        for n, leak in enumerate(leaks)
    ]
    flagged = flag_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert dict(flagged.select("doc_id", "matches.item_id").collect()) == {
        n: [n] for n in range(len(items))
    }


def test_detects_embedded_excerpts_and_short_items(spark):
    items = [
        generate_text(1, 59),
        generate_text(2, 300),
        generate_text(3, 15),
        generate_text(4, 5),
        generate_text(5, 3),
    ]
    leaked_spans = [
        (0, 10, 40),
        (0, 39, 20),
        (1, 137, 20),
        (2, 2, 10),
        (3, 0, 5),
        (4, 0, 3),
    ]
    too_short_spans = [(1, 137, 19), (3, 0, 4)]
    excerpts = [
        " ".join(items[item_id].split()[start : start + size])
        for item_id, start, size in leaked_spans + too_short_spans
    ]
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(20, 400)} {excerpt} {generate_text(21, 400)}"
            for excerpt in excerpts
        ],
    )
    flagged = (
        flag_contamination(docs, make_benchmark_df(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    similarities = [
        pytest.approx((size - 1) / (len(items[item_id].split()) - 1))
        for item_id, _, size in leaked_spans
    ]
    expected = [
        [(similarity, item_id, 400, size)]
        for similarity, (item_id, _, size) in zip(similarities, leaked_spans)
    ]
    assert [[tuple(match) for match in row.matches] for row in flagged] == [
        *expected,
        [],
        [],
    ]


def test_empty_benchmark_flags_nothing(spark):
    assert (
        not flag_contamination(
            make_documents_df(spark, [generate_text(1)]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark):
    def normalize_text(text):
        return "".join(filter(str.isalnum, text.casefold()))

    data_dir = data_folder("sf0.01")
    items = [
        normalize_text(item.text)
        for item in queries.read_corpus_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        doc.doc_id: normalize_text(doc.text)
        for doc in queries.read_corpus_table(spark, data_dir, "documents").collect()
    }
    counts = dict(
        queries.benchmark_contamination(spark, data_dir)
        .select("doc_id", "n_items")
        .collect()
    )
    assert counts == {
        doc_id: sum(item in text for item in items) for doc_id, text in texts.items()
    }
