"""Test every operator and pipeline stage on nulls, duplicates, edge-case text, empty input and column name conflicts."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from shoptrail.llm import queries
from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.jaccard_join import jaccard_join
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.line_templates import drop_recurring_lines
from shoptrail.llm.lm_scoring import score_documents
from shoptrail.llm.packing import pack_documents
from shoptrail.llm.quality import judge_quality
from shoptrail.llm.sharding import assign_shards
from shoptrail.llm.token_counts import count_prefix_tokens
from shoptrail.llm.tokenizer_files import tokenizer_path
from shoptrail.llm.toxicity import score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import Result, data_folder, get_selected_params, started

COUNTING = tokenizer_path(queries.COUNTING_TOKENIZER)
PACKING = tokenizer_path(queries.PACKING_TOKENIZER)

ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(1)),
    (None, None),
    (50, generate_text(2)),
    (50, generate_text(2)),
    (50, generate_text(3, 30_000)),
]
CONFLICTING_COLUMNS = (
    "row key row_key text_key _spread range rank start SIZE shard slot N_WORDS kept n_tokens prefix_tokens license"
    " notices contaminated matches dropped dropped_lines toxicity label held_out score piece length offset region"
).split() + ["with.dot"]

# Name -> (operator, expected output for null text, whether extra input columns are preserved).
OPERATORS = {
    "quality": (judge_quality, {"n_words": 0, "kept": False}, True),
    "tokens": (
        lambda docs_df: count_prefix_tokens(docs_df, COUNTING),
        {"n_tokens": 0},
        True,
    ),
    "licenses": (scan_licenses, {"license": "none", "notices": []}, True),
    "leaks": (
        lambda docs_df: flag_contamination(
            docs_df,
            docs_df.where("length(text) < 5000").withColumnRenamed("doc_id", "item_id"),
        ),
        {"contaminated": False, "matches": []},
        True,
    ),
    "join": (jaccard_join, {"n_shingles": 0, "component_id": 0, "n_links": 0}, False),
    "pieces": (
        lambda docs_df: pack_documents(docs_df, PACKING).where("piece = 0"),
        {"token_ids": bytes(4)},
        False,
    ),
    "scores": (
        lambda docs_df: score_documents(docs_df, iterations=1),
        {"n_tokens": 1, "held_out": False},
        False,
    ),
    "shards": (
        lambda docs_df: assign_shards(docs_df, 3),
        {"size": 8, "shard": 0},
        True,
    ),
    "toxicity": (score_toxicity, {"toxicity": pytest.approx(0, abs=0.1)}, True),
    "lines": (drop_recurring_lines, {"text": None, "dropped_lines": []}, True),
}

# IDs of the rows in ROWS that each stage is expected to drop.
EXCLUDED_DOC_IDS = {
    "quality_rules": [*range(len(EDGE_CASE_TEXTS)), None],
    "jaccard_join": [50],
}


@pytest.fixture(scope="module")
def results(request, spark):
    def run_case(name, table):
        doc_ids, texts = {
            "odd": zip(*ROWS),
            "blank": ([1, 2, None], [None, "", " "]),
            "empty": ([], []),
        }[table]
        metadata_columns = {
            "lang": lit(None).cast("string"),
            "source": lit("s"),
            "n_chars": lit(None).cast("long"),
        }
        docs_df = (
            make_documents_df(spark, texts, doc_ids)
            .coalesce(2)
            .withColumns(
                metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
            )
        )
        if name in OPERATORS:
            return Result.of(OPERATORS[name][0](docs_df))
        return Result.of(dict(STAGES)[name](spark, docs_df, data_folder("sf0.001")))

    with started(run_case, get_selected_params(request, "name", "table")) as futures:
        yield futures


@pytest.fixture
def rows(results, name, table):
    result = results[name, table].result()
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    return [dict(zip(result.columns, row)) for row in result.rows]


@pytest.mark.parametrize(("name", "table"), [(name, "odd") for name in OPERATORS])
def test_operator_returns_one_result_per_input_row(rows, name):
    _, expected_for_null_text, preserves_columns = OPERATORS[name]
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    [row] = [row for row in rows if row["doc_id"] == 0]
    assert {
        column: row[column] for column in expected_for_null_text
    } == expected_for_null_text
    passthrough_columns = (
        "row",
        "key",
        "row_key",
        "text_key",
        "_spread",
        "rank",
        "dropped",
        "with.dot",
    )
    assert set(map(row.get, passthrough_columns)) == {
        "mine" if preserves_columns else None
    }


@pytest.mark.parametrize(("name", "table"), [(name, "odd") for name, _ in STAGES])
def test_stage_drops_only_expected_rows(rows, name):
    doc_id_counts = Counter(row["doc_id"] for row in rows if row.get("piece", 0) == 0)
    assert doc_id_counts == Counter(doc_id for doc_id, _ in ROWS) - Counter(
        EXCLUDED_DOC_IDS.get(name, [])
    )
    assert name == STAGES[-1][0] or tuple(rows[0]) == DOCUMENT_COLUMNS


@pytest.mark.parametrize(("name", "table"), [(name, "blank") for name in OPERATORS])
def test_operator_preserves_rows_when_all_texts_are_blank(rows):
    assert len(rows) == 3


@pytest.mark.parametrize(
    ("name", "table"), [(name, "empty") for name in (*OPERATORS, *dict(STAGES))]
)
def test_empty_input_returns_no_rows(rows):
    assert rows == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Deliberately corrupted input: "a", a space and a byte that is never valid in UTF-8.
    corrupted_df = spark.sql("SELECT 1L AS doc_id, CAST(x'6120FF' AS string) AS text")
    assert judge_quality(corrupted_df).select("n_words", "word_chars").collect() == [
        (2, 2)
    ]
