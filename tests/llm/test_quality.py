"""Test repetition metrics against a pure Python reference and quality rules at their thresholds."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.quality import judge_quality, measure_repetition
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    make_documents_df,
    many_examples,
    generate_text,
    repetitive_texts,
    split_words,
)
from tests.support import data_folder


def reference_quality_metrics(text):
    words = split_words(text)
    total_chars = max(sum(map(len, words)), 1)
    line_counts = Counter(line for line in text.split("\n") if split_words(line))
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "line_coverage": sum(
            (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
        )
        / total_chars,
    }
    for size in range(2, 6):
        ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        ngram_counts, first_positions = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if first_positions[ngram] < i
            for k in range(size)
        }
        metrics[f"ngram_coverage_{size}"] = (
            sum(len(words[i]) for i in duplicate_positions) / total_chars
        )
        if size == 3:
            covered_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(size)
            }
            metrics["n_repeat_words"] = len(covered_positions)
    return metrics


@many_examples
@given(st.lists(repetitive_texts, min_size=1, max_size=4))
@example(EDGE_CASE_TEXTS[1:])
def test_metrics_match_reference_implementation(texts):
    actual = measure_repetition(pa.array(texts), longest=5)
    for doc_index, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert {name: actual[name][doc_index] for name in expected} == pytest.approx(
            expected
        )


def test_each_rule_rejects_only_beyond_its_threshold(spark):
    def make_repetitive_text(n_repeated, n_distinct):
        return "a " * n_repeated + " ".join(
            f"distinct-word-{n}" for n in range(n_distinct)
        )

    cases = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["n_words"],
        None: ["n_words"],
        make_repetitive_text(50, 50): [],
        make_repetitive_text(51, 49): ["n_repeat_words"],
        generate_text(2).replace(" ", " | "): ["n_symbols"],
        f"home news help\n{generate_text(3, 50)}\nhome news help": [],
    }
    duplicate_paragraph_text = (
        f"{generate_text(4, 40)}\n{generate_text(5, 100)}\n{generate_text(4, 40)}"
    )
    *case_rows, duplicate_paragraph_row = (
        judge_quality(make_documents_df(spark, [*cases, duplicate_paragraph_text]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in case_rows] == [
        (rules, not rules) for rules in cases.values()
    ]
    assert not duplicate_paragraph_row.base_failed and not duplicate_paragraph_row.kept
    assert {"line_coverage", "ngram_coverage_10"} <= set(
        duplicate_paragraph_row.failed_rules
    )


def test_query_matches_reference_sql(spark):
    assert_agrees_with_sql(
        queries.repetition_quality(spark, data_folder("sf0.01")),
        "repetition_quality",
        "sf0.01",
    )
