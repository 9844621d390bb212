"""Score documents with a hidden Markov language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
)

from shoptrail.llm.batches import Columns, map_partitions, slice_batches, extract_texts
from shoptrail.llm.hmm import HiddenMarkovModel
from shoptrail.llm.ragged import from_binary, to_binary, to_list_array
from shoptrail.llm.vocabulary import (
    MAX_FREQUENT_WORDS,
    SMOOTHING,
    SymbolTable,
    Vocabulary,
    tokenize,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.scratch import materialize, releasing_shuffles

STATES = 16
ITERATIONS = 4

_ENCODED_SCHEMA = "doc_id long, held_out boolean, symbols binary, rare array<long>, log_counts double, log_mass double"
_SCORED_SCHEMA = "row long, likelihood double"


def score_documents(
    docs: DataFrame,
    held_out: Column | bool = False,
    n_states: int = STATES,
    iterations: int = ITERATIONS,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and compute the log10 probability of every row.

    Tokens are the ASCII-lowercased words plus one end token. Each state emits a symbol: either a frequent word or
    the shape of a rare word. Words within a shape are weighted by their exact counts with add-0.5 smoothing. The
    model therefore covers the whole vocabulary while the broadcast size stays bounded.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (unigram baseline with add-0.5 smoothing) and ``score`` (from the HMM).

    A null or empty text consists of just the end token, and a null ``held_out`` is treated as false. Long texts are
    scored as one sequence. Duplicate rows all count in training and get the same score. Without training rows, the
    model is uniform over word shapes. Other columns are dropped.
    """
    texts = docs.select(
        "doc_id", "text", coalesce(lit(held_out), lit(False)).alias("held_out")
    )
    with releasing_shuffles(docs.sparkSession):
        vocabulary = Vocabulary.count(texts.where(~col("held_out")), max_frequent_words)
        encoded = materialize(
            _encode(texts, vocabulary.symbols).withColumn(
                "row", monotonically_increasing_id()
            )
        )
    model = train(
        encoded.where(~col("held_out")), vocabulary.symbols.mass, n_states, iterations
    )

    # Encoding treats every rare word as unseen, so correct the scores of those that occurred in training.
    correction = log10(col("count") / SMOOTHING + 1)
    rare_word_stats = (
        lookup_join(
            encoded.select("row", explode("rare").alias("word")),
            vocabulary.rare_words,
            ["word"],
        )
        .groupBy("row")
        .agg(count("*").alias("rare_known"), F.sum(correction).alias("rare_gain"))
    )
    n_tokens = (octet_length("symbols") / 2).cast("long")
    log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    return (
        encoded.withColumns({"n_tokens": n_tokens, "n_rare": size("rare")})
        .join(_compute_likelihoods(encoded, model), "row")
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + coalesce("rare_known", lit(0))).alias(
                "n_known"
            ),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (col("likelihood") + log_counts - col("log_mass")).alias("score"),
        )
    )


def train(
    sequences: DataFrame, symbol_mass: np.ndarray, n_states: int, iterations: int
) -> HiddenMarkovModel:
    """Run Baum-Welch on ``symbols``, summing expected counts within each partition and then across partitions."""
    model = HiddenMarkovModel.initial(symbol_mass, n_states)
    for _ in range(iterations):
        model = HiddenMarkovModel.from_counts(
            _compute_expected_counts(sequences, model), symbol_mass
        )
    return model


def _compute_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    model_bc = sequences.sparkSession.sparkContext.broadcast(model)
    state_columns = [f"state_{state}" for state in range(len(model.start))]
    shape = (1 + len(state_columns) + len(model.emission), len(state_columns))

    def accumulate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(shape)
        for batch in batches:
            counts += model_bc.value.expected_counts(
                *from_binary(batch["symbols"], np.uint16)
            )
        nonzero_events = np.flatnonzero(counts.any(axis=1))
        yield {
            "event": nonzero_events,
            **dict(zip(state_columns, counts[nonzero_events].T)),
        }

    schema = ", ".join(["event int", *(f"{name} double" for name in state_columns)])
    partial_counts = map_partitions(
        sequences.select("symbols"), accumulate_counts, schema
    )
    summed = (
        partial_counts.groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in state_columns))
        .toArrow()
    )
    model_bc.unpersist()
    totals = np.zeros(shape)
    totals[summed["event"].to_numpy()] = np.column_stack(
        [summed[name].to_numpy() for name in state_columns]
    )
    return totals


def _encode(texts: DataFrame, symbols: SymbolTable) -> DataFrame:
    symbols_bc = texts.sparkSession.sparkContext.broadcast(symbols)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        log_mass = np.log10(symbols_bc.value.mass)
        for batch in slice_batches(batches, "text"):
            tokens, shapes, offsets = tokenize(extract_texts(batch))
            symbol_ids, counts = symbols_bc.value.look_up(tokens, shapes)
            rare_indices = np.flatnonzero(counts == 0)
            yield {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "symbols": to_binary(symbol_ids, offsets),
                "rare": to_list_array(
                    tokens[rare_indices], np.searchsorted(rare_indices, offsets)
                ),
                "log_counts": np.add.reduceat(
                    np.log10(counts + SMOOTHING), offsets[:-1]
                ),
                "log_mass": np.add.reduceat(log_mass[symbol_ids], offsets[:-1]),
            }

    return map_partitions(texts, encode, _ENCODED_SCHEMA)


def _compute_likelihoods(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    model_bc = encoded.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sequences = from_binary(batch["symbols"], np.uint16)
            yield {
                "row": batch["row"],
                "likelihood": model_bc.value.log10_likelihoods(*sequences),
            }

    return map_partitions(encoded.select("row", "symbols"), score, _SCORED_SCHEMA)
