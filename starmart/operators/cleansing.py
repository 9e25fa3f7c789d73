"""Row-level cleansing transformations. Each modifies only its target columns."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substr,
    substring,
    trim,
    upper,
    when,
)

from starmart.functions.arithmetic import int_div
from starmart.functions.dates import parse_int_date
from starmart.functions.text import UNKNOWN, map_code_to_label, hyphens_to_underscores


def trim_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return rows.withColumns({column: trim(column) for column in columns})


def decode_codes(
    rows: DataFrame, column: str, labels: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Map codes to their labels. Null and unmapped codes become ``default``."""
    return rows.withColumn(
        column, coalesce(map_code_to_label(col(column), labels), lit(default))
    )


def standardize_names(
    rows: DataFrame, column: str, aliases: Mapping[str, str], default: str = UNKNOWN
) -> DataFrame:
    """Trim names and resolve aliases. Blanks become ``default``; other names pass through."""
    name = trim(column)
    standardized = coalesce(
        map_code_to_label(name, aliases), when(name != "", name), lit(default)
    )
    return rows.withColumn(column, standardized)


def split_composite_key(
    rows: DataFrame, column: str, parts: Mapping[str, slice]
) -> DataFrame:
    """Split a key into the columns named in ``parts``, replacing hyphens with underscores."""
    key = hyphens_to_underscores(column)

    def extract_part(part: slice) -> Column:
        start = part.start or 0
        length = None if part.stop is None else lit(part.stop - start)
        return substr(key, lit(start + 1), length)

    return rows.withColumns({name: extract_part(part) for name, part in parts.items()})


def fill_defaults(rows: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with per-column default values."""
    return rows.withColumns(
        {column: coalesce(column, lit(default)) for column, default in defaults.items()}
    )


def parse_int_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ``yyyymmdd`` integers as dates. Invalid dates become null."""
    return rows.withColumns({column: parse_int_date(col(column)) for column in columns})


def repair_amount_and_price(
    rows: DataFrame, amount: str, quantity: str, price: str
) -> DataFrame:
    """Recompute the amount from the price, and a missing or non-positive price from the amount.

    Both repairs run in one projection so that each reads the raw values, not the other's output.
    Both results are ``bigint``, since a mis-scanned quantity can overflow a 32-bit integer.
    """
    raw_amount = col(amount).cast("bigint")
    raw_price = col(price).cast("bigint")
    units = col(quantity)
    return rows.withColumns(
        {
            amount: coalesce(
                units * F.abs(raw_price), when(raw_amount > 0, raw_amount)
            ),
            price: when(raw_price > 0, raw_price).otherwise(int_div(raw_amount, units)),
        }
    )


def strip_key_prefix(rows: DataFrame, column: str, prefix: str) -> DataFrame:
    """Remove one leading ``prefix`` from the key, ignoring case."""
    key = col(column)
    has_prefix = upper(substring(key, 1, len(prefix))) == prefix.upper()
    stripped_key = substr(key, lit(len(prefix) + 1))
    return rows.withColumn(column, when(has_prefix, stripped_key).otherwise(key))


def strip_key_separators(rows: DataFrame, column: str, separator: str) -> DataFrame:
    """Remove all occurrences of ``separator`` from the key."""
    return rows.withColumn(column, replace(column, lit(separator), lit("")))


def null_out_of_range(
    rows: DataFrame, column: str, low: date | int, high: date | int
) -> DataFrame:
    """Set values outside the inclusive range ``[low, high]`` to null."""
    value = col(column)
    return rows.withColumn(column, when(value.between(low, high), value))


def prefer_source(
    rows: DataFrame, primary: str, fallback: str, unknown: str = UNKNOWN
) -> DataFrame:
    """Fill ``primary`` from ``fallback`` where it is null or ``unknown``."""
    primary_value = when(col(primary) != unknown, col(primary))
    return rows.withColumn(primary, coalesce(primary_value, fallback, lit(unknown)))
