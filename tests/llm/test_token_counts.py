"""Test prefix token counts against encoding each prefix directly with the tokenizer."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm import prefix_bpe, queries
from shoptrail.llm.prefix_bpe import PrefixCounter
from shoptrail.llm.token_counts import (
    count_prefix_tokens,
    tokens_in_prefix,
    truncated_text,
)
from shoptrail.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    many_examples,
    generate_text,
)
from tests.support import data_folder

TOKENIZER_FILE = tokenizer_path(queries.COUNTING_TOKENIZER)
FRAGMENTS = [
    *"a e l r s t ' 're 'll ing the aaaa ! .. 7 É ß Σ İ 漢 😀 </w>".split(),
    "  ",
    *" \n\t\xa0\x1c",
]


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER_FILE)


@cache
def counter() -> PrefixCounter:
    return PrefixCounter(Path(TOKENIZER_FILE).read_text("utf-8"))


def tokens(text: str | None) -> int:
    return len(tokenizer().encode(text or "", add_special_tokens=False))


@many_examples
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example("Internationalization's we're!!! " + "a" * 40)
def test_prefix_counts_match_tokenizer(text):
    assert counter().counts(text) == [
        tokens(text[: end + 1]) for end in range(len(text))
    ]


@many_examples
@given(st.text(min_size=1) | st.text("eẸ́ \r\n각Å̈́ ≮", min_size=1))
def test_final_count_matches_tokenizer_for_arbitrary_text(text):
    counts = counter().counts(text)
    assert (len(counts), counts[-1]) == (len(text), tokens(text))


def test_combining_sequences_and_special_tokens_are_not_split():
    assert counter().counts("cafés")[3:] == [
        tokens("café"),
        tokens("café"),
        tokens("cafés"),
    ]
    assert counter().counts("a<|endoftext|>") == [1] + [2] * len("<|endoftext|>")


def test_cache_eviction_does_not_change_token_count(monkeypatch):
    monkeypatch.setattr(prefix_bpe, "_MAX_STATES", 3)
    assert counter().counts(generate_text(1))[-1] == tokens(generate_text(1))


def test_stored_counts_support_prefix_lookup_and_truncation(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40),
        "a b c d e f internationally known",
    ]
    count_prefix_tokens(make_documents_df(spark, texts), TOKENIZER_FILE).write.parquet(
        str(tmp_path / "counted")
    )
    reloaded_df = spark.read.parquet(str(tmp_path / "counted")).orderBy("doc_id")
    rows = reloaded_df.select(
        "n_tokens", tokens_in_prefix(0), tokens_in_prefix(9), truncated_text(7)
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        longest_prefix = text and max(
            (text[:end] for end in range(120) if tokens(text[:end]) <= 7), key=len
        )
        assert tuple(row) == (tokens(text), 0, tokens((text or "")[:9]), longest_prefix)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_prefix_tokens(
            make_documents_df(spark, []), tokenizer_path(queries.PACKING_TOKENIZER)
        )


def test_query_matches_tokenizer_on_sample_corpus(spark):
    data_dir = data_folder("sf0.001")
    docs = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens := tokens(text), n_tokens > 2048)
        for doc_id, text in docs
    ]
    assert sorted(
        row[:4] for row in queries.token_counts(spark, data_dir).collect()
    ) == sorted(expected)
