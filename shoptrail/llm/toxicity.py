"""Toxicity scoring with weak supervision, based on Ratner et al., "Data Programming" (2016).

Lexicon and regex voters (labelling functions) run on every document, a label model estimates their reliability, and
a linear classifier is trained on its posterior labels. The classifier also learns terms that no voter covers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, xxhash64

from shoptrail.llm.batches import (
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
    extract_texts,
)
from shoptrail.llm.identity import row_key
from shoptrail.llm.label_model import LabelModel
from shoptrail.llm.ragged import to_list_array
from shoptrail.llm.regression import LinearClassifier, SparseRows, softmax
from shoptrail.llm.terms import TermCounts, Terms
from shoptrail.llm.toxicity_voters import FixedVoters, MinedVoters
from shoptrail.operators.joins import size_aware_join, lookup_join
from shoptrail.scratch import materialize, materialize_with_metric, materialize_balanced

# Maximum labelled rows for lexicon mining. The classifier trains on these plus up to this many from the full corpus.
SAMPLE_ROWS = 15_000

# Vote patterns are collected to the driver, and there can be up to 2 ** MAX_VOTERS of them.
MAX_VOTERS = 20

_MAX_MINED_TERMS = 20_000
_MAX_FEATURE_TERMS = 4096

# Regularization strengths: a mined term needs several supporting rows to gain weight, while a voter may need only one.
_TERM_PENALTY, _VOTER_PENALTY = 1.0, 0.05


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: FixedVoters = FixedVoters(),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add a ``toxicity`` score in [0, 1] that depends only on the row's full text and the trained model.

    The optional ``labels`` (``doc_id``, ``toxic`` 0 or 1) are used to mine lexicons and supervise the label model.
    Null labels and labels for null or unknown ids are ignored, and conflicting labels resolve to toxic.
    Null or empty text gets the baseline score (no active features), and duplicate rows get identical scores.
    An existing ``toxicity`` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel.fit(docs, labels, voters, sample_rows)
    )
    return map_texts(
        docs,
        lambda texts: {"toxicity": broadcast_model.value.scores(texts)},
        "toxicity double",
    )


@dataclass(frozen=True)
class _Features:
    """Feature extractor for the classifier: fixed voter features followed by term features."""

    voters: FixedVoters
    terms: pd.Index

    @property
    def penalties(self) -> np.ndarray:
        return np.repeat(
            [_VOTER_PENALTY, _TERM_PENALTY],
            [len(self.voters.expected_rates), len(self.terms)],
        )

    def of(self, texts: pa.Array) -> SparseRows:
        terms = Terms(texts)
        votes = self.voters.votes(texts, terms)
        doc_terms = terms.among(self.terms)
        vote_rows, voter_ids = np.nonzero(votes)
        rows = np.r_[vote_rows, doc_terms.rows]
        features = np.r_[voter_ids, votes.shape[1] + doc_terms.features]
        order = np.argsort(rows, kind="stable")
        return SparseRows(len(texts), rows[order], features[order])

    def lists(self, texts: pa.Array) -> pa.Array:
        matrix = self.of(texts)
        return to_list_array(
            matrix.features, np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        )


@dataclass(frozen=True)
class ToxicityModel:
    label_model: LabelModel
    features: _Features
    classifier: LinearClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None,
        voters: FixedVoters,
        sample_rows: int,
    ) -> ToxicityModel:
        sample = _sample_training_rows(docs, labels, sample_rows)
        labelled = sample.where(col("label").isNotNull())
        mined = MinedVoters(
            TermCounts.of(
                labelled.withColumnRenamed("label", "target"), 3, 0.6, _MAX_MINED_TERMS
            )
        )
        ensemble = _VoterEnsemble(voters, mined)
        label_model = ensemble.fit_label_model(
            docs.select("text", lit(None).cast("double").alias("label")), labelled
        )

        examples = materialize(ensemble.posterior_labels(sample, label_model))
        features = _Features(
            voters, TermCounts.of(examples, 4, 0.6, _MAX_FEATURE_TERMS).terms
        )
        featurized = map_texts(
            examples,
            lambda texts: {"features": features.lists(texts)},
            "features array<int>",
        )
        rows = sorted(featurized.select("features", "target").collect())
        targets = np.array([(1 - row.target, row.target) for row in rows]).reshape(
            -1, 2
        )
        classifier = LinearClassifier.fit(
            SparseRows.of([row.features for row in rows]), targets, features.penalties
        )
        return cls(label_model, features, classifier)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return softmax(self.classifier.logits(self.features.of(texts)))[:, 1]


@dataclass(frozen=True)
class _VoterEnsemble:
    """Applies all voters to (``text``, ``label``) rows. ``label`` is set only for rows used in lexicon mining."""

    fixed: FixedVoters
    mined: MinedVoters

    def fit_label_model(self, corpus: DataFrame, labelled: DataFrame) -> LabelModel:
        """Fit the label model on vote pattern counts from the full corpus and, per label, the labelled sample."""
        prior_rates = np.array(self.fixed.expected_rates + self.mined.expected_rates).T
        bits = np.arange(prior_rates.shape[1])
        if len(bits) > MAX_VOTERS:
            raise ValueError(f"there are {len(bits)} voters, more than {MAX_VOTERS}")

        def encode_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                yield {
                    "pattern": self._votes(batch) @ (1 << bits),
                    "label": batch["label"],
                }

        vote_patterns = map_partitions(
            corpus.unionByName(labelled), encode_votes, "pattern long, label double"
        )
        counts = vote_patterns.groupBy("pattern", "label").count().toArrow()
        pattern, label, weights = (
            counts[name].to_numpy() for name in ("pattern", "label", "count")
        )
        # Rescale so the corpus and the labelled rows have equal total weight, regardless of corpus size.
        is_labelled = ~np.isnan(label)
        if is_labelled.any():
            weights = np.where(
                is_labelled,
                weights,
                weights * weights[is_labelled].sum() / weights[~is_labelled].sum(),
            )
        return LabelModel.fit(pattern[:, None] >> bits & 1, weights, label, prior_rates)

    def posterior_labels(self, sample: DataFrame, model: LabelModel) -> DataFrame:
        """Return each ``text`` with a ``target``: its label if known, otherwise the posterior probability."""

        def assign_targets(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, "text"):
                posterior = pa.array(model.posterior(self._votes(batch)))
                yield {
                    "text": batch["text"],
                    "target": batch["label"].fill_null(posterior),
                }

        return map_partitions(sample, assign_targets, "text string, target double")

    def _votes(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = extract_texts(batch)
        terms = Terms(texts)
        labels = batch["label"].to_numpy(zero_copy_only=False)
        return np.hstack(
            [self.fixed.votes(texts, terms), self.mined.votes(terms, labels)]
        )


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame | None, sample_rows: int
) -> DataFrame:
    """Hash-sample up to ``sample_rows`` (``text``, ``label``) rows each from the labelled set and the full corpus."""
    doc_id_col = col("doc_id").cast("long").alias("doc_id")
    keys = docs.select(doc_id_col, row_key()).distinct()
    if labels is None:
        keys = keys.withColumn("label", lit(None).cast("double"))
    else:
        labels_by_id = labels.groupBy(doc_id_col).agg(
            F.max(col("toxic").cast("double")).alias("label")
        )
        keys = lookup_join(keys, labels_by_id, ["doc_id"], "left")
    keys, counts = materialize_with_metric(
        keys.select("row_key", "label"), array(count("*"), count("label"))
    )

    def hash_sample(df: DataFrame, row_count: int) -> DataFrame:
        """Sample by hash, pre-filtering to bound the number of rows that reach the global sort and limit."""
        key_hash = xxhash64("row_key")
        return (
            df.where(pmod(key_hash, lit(row_count + 1)) < 2 * sample_rows)
            .orderBy(key_hash)
            .limit(sample_rows)
        )

    subset = (
        hash_sample(keys, counts[0])
        .union(hash_sample(keys.where(col("label").isNotNull()), counts[1]))
        .distinct()
    )
    sample = size_aware_join(
        docs.select(row_key(), "text"), subset, 2 * sample_rows, ["row_key"]
    )
    return materialize_balanced(
        sample.dropDuplicates(["row_key"]).select("text", "label")
    )
