"""Generic data quality checks. Row-level checks return predicates that are true for violations."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, trim, try_multiply


def value_counts(df: DataFrame, *columns: str, name: str = "row_count") -> DataFrame:
    """Count rows per distinct value or combination of values, including nulls."""
    return df.groupBy(*columns).agg(count("*").alias(name))


def find_duplicate_values(
    df: DataFrame, column: str, name: str = "row_count"
) -> DataFrame:
    """Return values that occur more than once, with their row counts."""
    return value_counts(df, column, name=name).filter(col(name) > 1)


def find_primary_key_violations(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate or null primary key values, with their row counts."""
    return value_counts(df, column).filter(
        (col("row_count") > 1) | col(column).isNull()
    )


def is_padded(*columns: str) -> Column:
    """Flag rows where any of the columns has leading or trailing spaces."""
    return reduce(or_, (col(column) != trim(column) for column in columns))


def is_out_of_range(column: str, low: date | int, high: date | int) -> Column:
    """Flag values below ``low`` or above ``high``. Nulls are not flagged."""
    return (col(column) < low) | (col(column) > high)


def is_negative_or_missing(column: str) -> Column:
    """Flag null or negative values."""
    return col(column).isNull() | (col(column) < 0)


def is_implausible_int_date(column: str, min_date: date, max_date: date) -> Column:
    """Flag out-of-range ``yyyymmdd`` integers, including 0 and values of the wrong length."""
    return is_out_of_range(column, int(f"{min_date:%Y%m%d}"), int(f"{max_date:%Y%m%d}"))


def is_out_of_order(start_column: str, *end_columns: str) -> Column:
    """Flag rows where the start date is after any of the end dates. Null dates are ignored."""
    return col(start_column) > reduce(least, map(col, end_columns))


def is_invalid_amount(amount: str, quantity: str, price: str) -> Column:
    """Flag rows where any input is null or non-positive, or ``amount != quantity * price``."""
    units = col(quantity).cast("bigint")
    unit_price = col(price)
    is_valid = (
        (units > 0)
        & (unit_price > 0)
        & (col(amount) == try_multiply(units, unit_price))
    )
    return ~is_valid.eqNullSafe(True)
