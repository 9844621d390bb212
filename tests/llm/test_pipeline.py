"""Test the pipeline end to end on a corpus with one injected test case per stage."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.queries import PACKING_TOKENIZER
from shoptrail.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import make_documents_df, generate_text


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(n, 200) for n in range(12)]
    footer = "\n" + generate_text(99, 70, 70)
    injected_texts = [
        "too short",
        "buy now " * 100,
        # An exact duplicate of the first document only after that document's footer is removed.
        clean_texts[0],
        f"{clean_texts[8]} and a few words more",
        f"{generate_text(50)} {generate_text(51, 30).upper()} {generate_text(52)}",
    ]
    docs_df = make_documents_df(
        spark,
        [text + footer * (n < 6) for n, text in enumerate(clean_texts)]
        + injected_texts,
    )
    docs_df.selectExpr(
        "*", "'xx' AS lang", "'s' AS source", "bigint(length(text)) AS n_chars"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    make_documents_df(spark, [generate_text(51, 30)]).toDF(
        "item_id", "text"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        n: len(tokenizer.encode(text)) + 1 for n, text in enumerate(clean_texts)
    }


def test_keeps_one_copy_of_shared_passage_and_drops_near_duplicate_entirely(spark):
    passage = generate_text(1, 80, 80)
    texts = [
        f"{passage}\n{generate_text(2)}",
        f"{passage}\n{generate_text(2)} and more",
        f"{generate_text(3)}\n{passage}",
        generate_text(4),
    ]
    docs_df = make_documents_df(spark, texts).selectExpr(
        "*", "'xx' AS lang", "'s' AS source", "bigint(length(text)) AS n_chars"
    )
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, corpus_pipeline.remove_recurring_lines(spark, docs_df, ""), ""
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [(0, texts[0]), (2, generate_text(3)), (3, texts[3])]
    ]
    assert (
        sorted(deduplicated_df.select("doc_id", "text", "n_chars").collect())
        == expected
    )
