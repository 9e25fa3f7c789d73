"""Shared column expressions for text sanitization, word splitting and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_like,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def has_word(text: Column | str) -> Column:
    """Return whether the text contains any character other than ASCII whitespace."""
    return regexp_like(text, lit(WORD_PATTERN))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]


def document_key() -> Column:
    """Build a sortable document key that handles null or repeated ids. Duplicate rows share it."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if that column exists."""
    updated_df = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return updated_df
    return updated_df.withColumn("n_chars", length("text").cast("bigint"))
