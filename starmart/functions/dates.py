"""Date expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, make_date, trunc, when

# Days per month in a non-leap year, indexed by month number.
MONTH_LENGTHS = [0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def parse_int_date(value: Column) -> Column:
    """Parse a ``yyyymmdd`` integer. Return null unless it is a valid eight-digit date.

    This runs three times per sales line, and arithmetic is several times faster than Spark's
    lenient parsers.
    """

    def is_february_29(year_divisor: int) -> Column:
        return value % (year_divisor * 10_000) == 229

    year = (value / 10_000).cast("int")
    month = (value / 100).cast("int") % 100
    day = value % 100
    is_regular_day = day.between(1, get(lit(MONTH_LENGTHS), month))
    is_leap_day = is_february_29(4) & (~is_february_29(100) | is_february_29(400))
    is_valid = value.between(1000_01_01, 9999_12_31) & (is_regular_day | is_leap_day)
    return make_date(year, month, when(is_valid, day))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def year_diff(start: Column | str, end: Column | str) -> Column:
    """Count the year boundaries between two dates: 31 December to 1 January is 1."""
    return F.year(end) - F.year(start)


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates: 31 January to 1 February is 1."""
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)
