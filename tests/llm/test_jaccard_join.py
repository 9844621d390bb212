"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import queries
from shoptrail.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shoptrail.llm.shingle_sets import ShingleSets
from shoptrail.llm.voronoi import Role, build_adjacency_matrix, split_region
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import data_folder


def brute_force_similar_pairs(texts, shingle_size, similarity):
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in map(lowered, texts)
    ]
    adjacency = np.zeros((len(shingle_sets),) * 2, bool)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        adjacency[i, j] = adjacency[j, i] = bool(a) and len(a & b) >= similarity * len(
            a | b
        )
    return shingle_sets, adjacency


def lowered(text):
    return split_words(text, lower=True)


def make_near_duplicate_texts():
    """Generate a chain of cumulative edits, a dense cluster, near-identical texts, and texts sharing only a prefix."""
    edit_chain = [generate_text(2, 200)]
    for step in range(70):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, step))
    dense_cluster = [
        replace_random_words(generate_text(1, 150), n % 6, n, choices=2)
        for n in range(120)
    ]
    near_identical = [f"{generate_text(3, 150)} end{n}" for n in range(40)]
    return (
        edit_chain
        + dense_cluster
        + near_identical
        + [f"{generate_text(4, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    )


@pytest.mark.parametrize("similarity", ["1/2", "4/5", "9/10", "1"])
def test_adjacency_matrix_matches_brute_force(similarity):
    texts = make_near_duplicate_texts()
    region = {Role.MEMBER: np.arange(len(texts))}
    actual = build_adjacency_matrix(
        ShingleSets.of_texts(pa.array(texts), 3), region, Fraction(similarity)
    )
    assert np.array_equal(
        actual, brute_force_similar_pairs(texts, 3, Fraction(similarity))[1]
    )


def test_split_region_separates_distant_clusters():
    shingle_sets = ShingleSets.of_texts(
        pa.array([replace_random_words(generate_text(n % 2), 3, n) for n in range(20)]),
        3,
    )
    subregions = split_region(
        shingle_sets,
        {Role.MEMBER: np.arange(20)},
        Role.MEMBER,
        np.arange(2),
        0.1,
        np.zeros(20, np.uint64),
    )
    assert all(
        len({row % 2 for rows in subregion.values() for row in rows}) <= 1
        for subregion in subregions
    )


@pytest.mark.parametrize(
    ("size", "similarity", "task_sets"), [(3, 0.9, 16), (5, 0.8, 512)]
)
def test_connected_components_and_degrees_match_brute_force(
    strained, size, similarity, task_sets
):
    at_threshold = [
        generate_text(5, 10 + size - 1),
        generate_text(5, round(10 * similarity) + size - 1),
        generate_text(5, 6 + size - 1),
    ]
    texts = (
        make_near_duplicate_texts()
        + EDGE_CASE_TEXTS * 2
        + at_threshold
        + [generate_text(6).upper(), generate_text(6), "TWO words"]
    )
    shingle_sets, adjacency = brute_force_similar_pairs(
        texts, size, Fraction(str(similarity))
    )
    component_ids = np.arange(len(texts))
    for _ in texts:
        component_ids = np.where(adjacency, component_ids, component_ids[:, None]).min(
            axis=1
        )
    result = jaccard_join(
        make_documents_df(strained, texts).repartition(3), size, similarity, task_sets
    )
    assert sorted(map(tuple, result.collect())) == list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, adjacency.sum(1))
    )


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    text_a = generate_text(1, 300)
    text_b = generate_text(2, 300)
    text_c = generate_text(3, 300)
    rows = [
        (None, text_a),
        (7, replace_random_words(text_a, 1, 0)),
        (9, text_a),
        (4, text_b),
        (4, text_b),
        (4, text_c),
        (5, ""),
        (6, ""),
    ]
    deduplicated = drop_near_duplicates(
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    assert sorted(map(tuple, deduplicated.collect())) == sorted([rows[1], *rows[4:]])


def test_query_matches_reference_sql(spark):
    assert_agrees_with_sql(
        queries.jaccard_components(spark, data_folder("sf0.01")),
        "jaccard_components",
        "sf0.01",
    )
