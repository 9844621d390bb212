"""Helpers for locating and loading ``tokenizers`` JSON files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer_definition(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file (a few MB regardless of corpus size) so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without padding or truncation, single-threaded by default because each task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer
