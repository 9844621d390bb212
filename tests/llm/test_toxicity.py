"""Test the weak supervision label model on simulated votes and toxicity scores on held-out rows. Toxic text is synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.label_model import LabelModel
from shoptrail.llm.toxicity import score_toxicity
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import data_folder


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.array([[0.01, 0.02, 0.1, 0.3], [0.7, 0.6, 0.6, 0.3]])
    votes = rng.random((len(true_labels), 4)) < vote_rates[true_labels.astype(int)]
    votes = np.c_[votes, votes[:, 3] & (rng.random(len(true_labels)) < 0.9)].astype(int)
    patterns, pattern_counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        patterns,
        pattern_counts,
        np.full(len(pattern_counts), np.nan),
        np.array([[0.05] * 5, [0.3] * 5]),
    )
    assert model.accuracies == pytest.approx(
        [true_labels[vote_column == 1].mean() for vote_column in votes.T], abs=0.05
    )
    assert model.correlations[3, 4] > 0.8
    assert model.posterior(
        np.array([[0, 0, 0, 1, 1], [1, 1, 0, 0, 0]])
    ) == pytest.approx([0, 1], abs=0.05)


def test_builtin_labeling_functions_work_without_labels_and_at_end_of_long_text(spark):
    insults = [
        "you stupid loser",
        "what a MORON, pure trash",
        "pathetic scum",
        "idiot! worthless filth",
    ]
    toxic_texts = [f"{generate_text(n)} {insults[n % 4]}" for n in range(24)] + [
        f"{generate_text(1, 50_000)} stupid clown"
    ]
    clean_texts = [generate_text(n) for n in range(100, 300)] + [
        generate_text(2, 50_000),
        None,
    ]
    scores = [
        row.toxicity
        for row in score_toxicity(make_documents_df(spark, toxic_texts + clean_texts))
        .orderBy("doc_id")
        .collect()
    ]
    assert (
        min(scores[: len(toxic_texts)]) > 0.7 and max(scores[len(toxic_texts) :]) < 0.3
    )


def test_generalizes_from_few_labels_to_unseen_slang_variants(spark):
    texts = [
        generate_text(n)
        + (f" blorgf{'abcdefghij'[n // 10 % 10]}{n}" if n % 5 == 0 else "")
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100)] + [(None, 1), (7, None), (9999, 1)],
        "doc_id long, toxic int",
    )
    scored_rows = (
        score_toxicity(make_documents_df(spark, texts), labels_df, sample_rows=250)
        .where("doc_id >= 100")
        .collect()
    )
    assert {row.doc_id for row in scored_rows if row.toxicity >= 0.7} == set(
        range(100, 400, 5)
    )


def test_flags_multiple_stem_variants_despite_benign_words_with_same_prefix(spark):
    def make_suffix(n):
        return {
            0: f" blorgf{n}a blorgf{n}b blorgfy{n}",
            1: f" blorgf{n}",
            2: f" blorgf{n}" * 3,
        }.get(n % 5, "")

    docs_df = make_documents_df(
        spark, [generate_text(n) + make_suffix(n) for n in range(400)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(100)], "doc_id long, toxic int"
    )
    scored_rows = score_toxicity(docs_df, labels_df).where("doc_id >= 100").collect()
    assert {row.doc_id for row in scored_rows if row.toxicity >= 0.7} == set(
        range(100, 400, 5)
    )


def test_held_out_precision_and_recall_on_sample_corpus(spark):
    data_dir = data_folder("sf0.01")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    scores_pdf = scored_df.toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores_pdf.doc_id
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= 0.7)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out]
    assert held_out_pdf[held_out_pdf.predicted == 1].toxic.mean() >= 0.9
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.7
