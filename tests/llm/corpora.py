"""Small synthetic corpora and helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.queries import read_reference_sql
from tests.support import assert_same_rows, data_folder

SYLLABLES = "ka lo mi ren tu sha vel dor pin gra zu nef ö é".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two Words",
    "no break spaces\x1c\x85here",
    "nul\x00 inside\x00",
    "line\r\nline\r\nline\n\n\nline",
    "ÀB àb ß İ ΣΑΣ é 😀 漢字 #*$%&|<>",
    "it's we're <|endoftext|>\n\n<|endoftext|>x <|startoftext|>",
    "x" * 30_000,
    "la " * 5_000,
]

# Draw from a small set of words and separators to produce highly repetitive texts.
repetitive_texts = st.lists(
    st.sampled_from(["a", "B", "é#", "ccc" * 12, " ", " ", " ", "\n", "\t"]),
    max_size=80,
).map("".join)
many_examples = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def generate_text(seed: int, num_words: int = 120, words_per_line: int = 20) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )


def replace_random_words(
    text: str, num_edits: int, seed: int, choices: int = 10**6
) -> str:
    """Replace ``num_edits`` random words with new ones drawn from a vocabulary of size ``choices``."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(choices)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    )


def assert_agrees_with_sql(
    result: DataFrame, query_name: str, scale: str = "sf0.001"
) -> None:
    """Assert that ``result`` matches the reference SQL run in DuckDB, comparing only the columns the SQL returns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_folder(scale)}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(read_reference_sql(query_name))
        assert_same_rows(
            result.select(*expected.columns).collect(), expected.fetchall()
        )
