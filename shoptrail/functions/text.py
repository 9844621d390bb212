"""Column expressions for splitting and parsing text fields in the shop's logs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)


def split_fields(text: Column, separator: str) -> Column:
    """Split on a comma, space or tab, dropping trailing empty fields.

    Leading and inner empty fields are preserved. An empty string yields one empty field; a string of
    only separators yields an empty array.
    """
    trimmed = rtrim(text, lit(separator))
    return when(
        (trimmed == "") & (text != ""), array().cast("array<string>")
    ).otherwise(split(trimmed, separator))


def split_lines(text: Column) -> Column:
    """Split text into lines on CRLF, LF or CR. A trailing line terminator does not add an empty line."""
    body = regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return when(text == "", array().cast("array<string>")).otherwise(
        split(body, r"\r\n|\n|\r")
    )


def distinct_items(id_list: Column) -> Column:
    """Return the distinct non-empty items of a comma-separated list in ascending order."""
    return sort_array(array_remove(array_distinct(split(id_list, ",")), ""))


def is_malformed_id_list(id_list: Column) -> Column:
    """Return true if the value is non-null and is not a comma-separated list of digit-only ids."""
    return coalesce(id_list.rlike(r"[^0-9,]|,,|\A,|,\z|\A\z"), lit(False))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_hidden_file(path: Column) -> Column:
    """Return true if the path's basename starts with an underscore or a dot."""
    basename = substring_index(path, "/", -1)
    return basename.startswith("_") | basename.startswith(".")
