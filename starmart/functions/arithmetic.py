"""Integer arithmetic for monetary amounts: truncating division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    count,
    lit,
    regexp_replace,
    try_divide,
    try_mod,
    when,
)


def int_div(dividend: Column, divisor: Column) -> Column:
    """Divide and truncate toward zero. Return null if the divisor is zero."""
    return call_function("div", dividend, when(divisor != 0, divisor))


def int_mean(values: Column | str) -> Column:
    """Aggregate: return the mean of the non-null values, truncated toward zero."""
    return int_div(F.sum(values), count(values))


def sum_or_zero(values: Column | str) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def rounded_div(dividend: Column, divisor: Column) -> Column:
    """Divide and round to the nearest integer, half away from zero, without floating point."""
    magnitude = int_div(F.abs(dividend) * 2 + F.abs(divisor), F.abs(divisor) * 2)
    return when((dividend < 0) != (divisor < 0), -magnitude).otherwise(magnitude)


def mean_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Aggregate: return the mean per-row ratio of two integers, rounded to ``places`` decimals.

    Rows with a null or zero denominator are skipped. Averaging doubles would round ties
    differently depending on row order, so integer parts are summed as integers and fractional
    parts as decimals with scale 26. Their total is then rounded to scale 14, so that repeating
    decimals such as 1/3 + 1/3 + 1/3 sum exactly.
    """
    return mean_of_ratio_sums(*ratio_sums(numerator, denominator), places)


def ratio_sums(numerator: Column, denominator: Column) -> tuple[Column, Column, Column]:
    """Return additive aggregates for ``mean_ratio``: quotient sum, fraction sum and row count."""
    quotient = int_div(numerator, denominator)
    remainder = try_mod(numerator, denominator)
    fraction = when(
        remainder != 0, try_divide(remainder.cast("decimal(25,15)"), denominator)
    )
    return F.sum(quotient), F.sum(fraction), count(quotient)


def mean_of_ratio_sums(
    int_sum: Column, frac_sum: Column, row_count: Column, places: int
) -> Column:
    """Compute ``mean_ratio`` from the partial aggregates returned by ``ratio_sums``."""
    total = int_sum + coalesce(frac_sum, lit(0)).cast("decimal(26,14)")
    return rounded_div(total * 10**places, row_count) / 10**places


def format_percent(part: Column, total: Column) -> Column:
    """Format a ratio as a percentage with at most two decimals: ``50%``, ``33.33%``.

    Return null if ``total`` is zero. Otherwise, a null input produces just the percent sign.
    """
    basis_points = rounded_div(
        part.cast("decimal(20,0)") * 10_000, total.cast("decimal(20,0)")
    )
    digits = (
        (basis_points.cast("decimal(20,0)") / 100).cast("decimal(22,2)").cast("string")
    )
    formatted = concat_ws("", regexp_replace(digits, r"\.?0+$", ""), lit("%"))
    return when(~total.eqNullSafe(0), formatted)
