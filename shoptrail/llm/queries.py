"""``query(spark, data)`` entry points that run each corpus operator on all ``documents`` with standard settings."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    get,
    lit,
    octet_length,
    size,
    sort_array,
)

from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.jaccard_join import jaccard_join
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.line_templates import drop_recurring_lines
from shoptrail.llm.lm_scoring import score_documents
from shoptrail.llm.packing import (
    SEQUENCE_TOKENS,
    split_into_pieces,
    assign_pieces_to_sequences,
)
from shoptrail.llm.quality import judge_quality
from shoptrail.llm.sharding import assign_shards
from shoptrail.llm.token_counts import count_prefix_tokens, longest_prefix
from shoptrail.llm.tokenizer_files import tokenizer_path
from shoptrail.llm.toxicity import score_toxicity

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(spark: SparkSession, data: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{table}.parquet")


def read_reference_sql(query_name: str) -> str:
    """Read the DuckDB statement in ``sql/`` that is the simple reference implementation of a query's exact columns."""
    return (resources.files(__package__) / "sql" / f"{query_name}.sql").read_text(
        "utf-8"
    )


def repetition_quality(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    quality_df = judge_quality(_read_texts(spark, data))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols, *quality_df.drop("text", *leading_cols).columns
    )


def token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's byte and token counts, and how many of its characters fit in one training sequence."""
    return count_prefix_tokens(
        _read_texts(spark, data), tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(_text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
        longest_prefix(SEQUENCE_TOKENS).alias("chars_within_limit"),
    )


def license_families(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's license family, evidence for its highest-confidence notice, and all detected families."""
    licenses_df = scan_licenses(_read_texts(spark, data)).withColumn(
        "surest", get("notices", 0)
    )
    return licenses_df.select(
        "doc_id",
        "license",
        "surest.paragraph",
        "surest.probability",
        "surest.template_share",
        array_join(sort_array(array_distinct("notices.family")), ",").alias("families"),
    )


def benchmark_contamination(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and best match location."""
    flagged_df = flag_contamination(
        _read_texts(spark, data), read_corpus_table(spark, data, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        get("matches", 0).alias("best"),
    ).select("doc_id", "contaminated", "n_items", "best.*")


def jaccard_components(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's connected component and degree, linking texts at 3-word shingle Jaccard >= 0.9."""
    return jaccard_join(_read_texts(spark, data), shingle_words=3, similarity=0.9)


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Return the training sequence and offset assigned to each piece of every document."""
    return build_packing_manifest(_read_texts(spark, data))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack the documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    pieces = split_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on 80% of the corpus."""
    return score_documents(_read_texts(spark, data), held_out=_in_held_out_fold(5))


def byte_balanced_shards(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's shard and slot after splitting the corpus into 24 contiguous, byte-balanced shards."""
    return assign_shards(_read_texts(spark, data), SHARDS).select(
        "doc_id",
        "size",
        crc32(_text_bytes()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's toxicity score. Labels for a third of the documents are held out for evaluation."""
    train_labels = read_corpus_table(spark, data, "labels").where(~_in_held_out_fold(3))
    return score_toxicity(_read_texts(spark, data), train_labels).select(
        "doc_id",
        _in_held_out_fold(3).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def template_line_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Drop lines whose template recurs across the corpus, returning each cleaned text and its dropped line count."""
    cleaned_df = drop_recurring_lines(_read_texts(spark, data))
    return cleaned_df.select(
        "doc_id", "text", size("dropped_lines").alias("n_dropped_lines")
    )


def _in_held_out_fold(num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def _read_texts(spark: SparkSession, data: str) -> DataFrame:
    return read_corpus_table(spark, data, "documents").select("doc_id", "text")


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")
