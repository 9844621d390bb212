"""Test the hidden Markov model against brute-force path enumeration and check its scores on held-out text."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from shoptrail.llm import queries
from shoptrail.llm.hmm import HiddenMarkovModel
from shoptrail.llm.lm_scoring import score_documents, train
from shoptrail.llm.ragged import lengths_to_offsets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, data_folder

SEQUENCES = [[0, 3, 1], [2], [1, 1, 0, 2, 3], [3, 0, 0]]


def flatten_sequences(sequences):
    return np.concatenate(sequences).astype(np.uint16), lengths_to_offsets(
        np.array(list(map(len, sequences)))
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    log_likelihoods = []
    counts = np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = model.start[paths[:, 0]] * model.emission[symbols, paths].prod(
            axis=1
        )
        path_probs *= model.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            np.add.at(
                counts,
                (np.r_[0, 1 + path[:-1], 4 + np.array(symbols)], np.r_[path, path]),
                posterior,
            )
    assert model.log10_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        log_likelihoods
    )
    assert model.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        counts, rel=1e-4
    )


def test_distributed_training_matches_local_training(spark):
    rng = np.random.default_rng(1)
    symbol_mass = np.ones(5)
    sequences = [
        rng.integers(n % 3, 5, size=1 + 37 * n).astype(np.uint16) for n in range(20)
    ]
    expected = HiddenMarkovModel.initial(symbol_mass, 3)
    for _ in range(2):
        counts = expected.expected_counts(*flatten_sequences(sequences))
        expected = HiddenMarkovModel.from_counts(counts, symbol_mass)
    assert counts[4:].sum() == pytest.approx(sum(map(len, sequences)), rel=1e-5)
    sequences_df = spark.createDataFrame(
        [(sequence.tobytes(),) for sequence in sequences], "symbols binary"
    ).repartition(3)
    assert train(sequences_df, symbol_mass, 3, 2).emission == pytest.approx(
        expected.emission, rel=1e-4
    )


@pytest.mark.parametrize("max_frequent_words", [0, 300])
def test_counts_and_base_scores_are_exact_for_any_broadcast_vocabulary_size(
    strained, max_frequent_words
):
    texts = EDGE_CASE_TEXTS * 2 + ["a a\ta\na"] + [generate_text(n) for n in range(30)]
    tokenized_docs = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for doc_id, tokens in enumerate(tokenized_docs)
        if doc_id % 5 != 1
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id % 5 == 1,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (
            math.fsum(
                math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
            ),
        )
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    scored_df = score_documents(
        make_documents_df(strained, texts),
        col("doc_id") % 5 == 1,
        4,
        1,
        max_frequent_words,
    )
    assert_same_rows(scored_df.drop("score").collect(), expected)


def test_scores_are_finite_without_training_rows(spark):
    [row] = score_documents(
        make_documents_df(spark, ["a b"]), held_out=True, iterations=1
    ).collect()
    assert row[2:] == (3, 0, 0, pytest.approx(0), pytest.approx(-3 * math.log10(1024)))


def test_hmm_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores_pdf = queries.language_model_scores(spark, data_folder("sf0.001")).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores_pdf.doc_id
    ]
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert (scores_pdf.score < 0).all() and (
        held_out_pdf.score > held_out_pdf.base_score
    ).mean() > 0.9
    assert (
        held_out_pdf.score - held_out_pdf.base_score
    ).sum() / held_out_pdf.n_tokens.sum() > 0.2
