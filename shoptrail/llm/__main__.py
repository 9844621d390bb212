"""CLI entry point for the corpus jobs: ``python -m shoptrail.llm <job> --data DATA --output NEW_FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoptrail.llm import queries
from shoptrail.llm.packing import assemble_sequences, pack_documents
from shoptrail.llm.sharding import write_shards
from shoptrail.llm.tokenizer_files import tokenizer_path
from shoptrail.session import build_session

REPORTS = {
    "quality": queries.repetition_quality,
    "token-counts": queries.token_counts,
    "licenses": queries.license_families,
    "contamination": queries.benchmark_contamination,
    "near-duplicates": queries.jaccard_components,
    "line-dedup": queries.template_line_dedup,
    "lm-scores": queries.language_model_scores,
    "toxicity": queries.toxicity_scores,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shoptrail.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=[*REPORTS, "sequences", "shards"])
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, benchmark and labels",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus")
    docs = queries.read_corpus_table(spark, args.data, "documents")
    if args.job == "shards":
        write_shards(docs, args.output, queries.SHARDS)
    elif args.job == "sequences":
        assemble_sequences(
            pack_documents(docs, tokenizer_path(queries.PACKING_TOKENIZER))
        ).write.parquet(args.output)
    else:
        REPORTS[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
