"""Ranking and comparison operators for aggregated data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, when

from starmart.functions.arithmetic import int_div, format_percent


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify each row's source after a union."""
    return rows.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def sort_by_measure_desc(df: DataFrame, measure: str) -> DataFrame:
    """Sort by a measure, descending with nulls last, breaking ties by the first column."""
    return df.orderBy(desc(measure), df.columns[0])


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows. Each partition keeps its own top ``n``, avoiding a global sort."""
    return df.orderBy(*order_by).limit(n)


def rank_top_n(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows with their rank, overall or per ``partition_by`` group."""
    candidates = df if partition_by else top_n(df, order_by, n)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return candidates.withColumn(name, row_number).filter(col(name) <= n)


def running_total(
    periods: DataFrame, period: str, measure: str, name: str
) -> DataFrame:
    """Add the cumulative sum of a measure, ordered by period.

    Intended for one row per calendar period; use ``add_row_numbers`` for tables of unbounded size.
    """
    return periods.withColumn(name, F.sum(measure).over(Window.orderBy(period)))


def versus_average(periods: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    """Add the key's mean, truncated to an integer, as ``name``, plus ``diff_avg`` and ``avg_change``."""
    window = Window.partitionBy(key)
    mean = int_div(F.sum(measure).over(window), count(measure).over(window))
    return (
        periods.withColumn(name, mean)
        .withColumn("diff_avg", col(measure) - col(name))
        .withColumn(
            "avg_change", _label_change("diff_avg", "Above Avg", "Below Avg", "Avg")
        )
    )


def versus_previous(
    periods: DataFrame, key: str, period: str, measure: str, name: str
) -> DataFrame:
    """Add the key's previous value as ``name``, plus ``diff_prev`` and ``prev_change``."""
    return (
        periods.withColumn(
            name, lag(measure).over(Window.partitionBy(key).orderBy(period))
        )
        .withColumn("diff_prev", col(measure) - col(name))
        .withColumn(
            "prev_change",
            _label_change("diff_prev", "Increase", "Decrease", "No Change"),
        )
    )


def with_share_of_total(
    df: DataFrame, measure: str, total_col: str, percent_col: str
) -> DataFrame:
    """Add a measure's grand total and each group's share of it as a percentage string."""
    with_total = df.withColumn(total_col, df.agg(F.sum(measure)).scalar())
    return with_total.withColumn(
        percent_col, format_percent(col(measure), col(total_col))
    )


def _label_change(
    diff_col: str, positive_label: str, negative_label: str, default_label: str
) -> Column:
    return (
        when(col(diff_col) > 0, positive_label)
        .when(col(diff_col) < 0, negative_label)
        .otherwise(default_label)
    )
