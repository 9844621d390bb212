"""Document join keys that are safe to use with null or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, md5, struct, xxhash64

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_key() -> Column:
    """Return a non-null content hash of the text."""
    return md5(coalesce("text", lit(""))).alias("text_key")


def row_key() -> Column:
    """Return a non-null composite key of id and text hash that sorts by id."""
    # Match the stored key's type exactly; otherwise joins need a cast, which adds a shuffle.
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE).alias("row_key")


def to_keyed_rows(docs: DataFrame, key: Column, *drop_columns: str) -> DataFrame:
    """Select the key and nest all columns except ``drop_columns`` in a ``row`` struct to avoid name collisions."""
    return docs.drop(*drop_columns).select(key, struct("*").alias("row"))


def lookup_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each ``row_key`` in ``keys_df`` to one matching document, nested in a ``row`` struct."""
    return (
        to_keyed_rows(docs, row_key())
        .dropDuplicates(["row_key"])
        .join(keys_df, "row_key")
    )
