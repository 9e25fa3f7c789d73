"""String expressions. Trimming removes spaces only; tabs and other whitespace are preserved."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    replace,
    translate,
    trim,
    try_element_at,
    upper,
)

UNKNOWN = "n/a"


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label, ignoring case and padding. Return null for unmapped codes."""
    entries = [
        lit(item) for key, label in labels.items() for item in (key.upper(), label)
    ]
    return try_element_at(create_map(*entries), upper(trim(code)))


def ascii_upper(text: Column) -> Column:
    """Convert ASCII letters to uppercase, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def hyphens_to_underscores(key: Column | str) -> Column:
    """Replace hyphens with underscores to match the key format of the category table."""
    return replace(key, lit("-"), lit("_"))
