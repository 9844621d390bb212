"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.line_templates import drop_boilerplate, drop_recurring_lines
from shoptrail.llm.quality import judge_quality
from shoptrail.llm.queries import build_packing_manifest, read_corpus_table
from shoptrail.scratch import materialize, releasing_shuffles

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or symbol-heavy."""
    return (
        judge_quality(docs.select(*DOCUMENT_COLUMNS))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate, deduplicate long lines (keeping the first occurrence) and update ``n_chars``.

    Documents left empty are dropped; those with null text are kept. Among documents that share long lines,
    near-duplicates are removed first: without those lines they would no longer match their originals and
    would survive as fragments.
    """
    flagged_docs = drop_boilerplate(docs.select(*DOCUMENT_COLUMNS))
    overlapping_docs = materialize(
        _drop_emptied_documents(flagged_docs.where("shares_passage"))
    )
    deduped_docs = drop_recurring_lines(
        materialize(drop_near_duplicates(overlapping_docs))
    )
    return _drop_emptied_documents(
        flagged_docs.where("NOT shares_passage")
    ).unionByName(_drop_emptied_documents(deduped_docs))


def _drop_emptied_documents(cleaned_docs: DataFrame) -> DataFrame:
    is_unchanged = size("dropped_lines") == 0
    return (
        cleaned_docs.where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows, duplicate texts and near-duplicates, keeping the lowest id and all texts with no words."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row a position in a 2,048-token sequence. Null text counts as one EOS token."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_recurring_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage.

    Every stage returns empty output for empty input and ignores columns outside the document schema.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
