"""Operators for versioned records: deduplication, validity ranges and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, last, lead, lit, struct, when

from starmart.operators.skew import (
    hot_keys,
    salt_column,
    get_shuffle_partitions,
    with_hot_key_flag,
)


def keep_latest(
    df: DataFrame, key: str, order_by: Sequence[str], count_col: str | None = None
) -> DataFrame:
    """Deduplicate to the latest row per non-null key, ranked by ``order_by`` (nulls lowest).

    The remaining columns break ties, so the result is independent of input order. Using an
    aggregate reduces a hot key to one row per task before the shuffle, and also supports
    streaming. ``count_col`` adds each key's row count before deduplication.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name != key and name not in order_by),
    ]
    count_cols = [count_col] if count_col else []
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(struct(*sort_cols)).alias("_latest"),
            *(count("*").alias(c) for c in count_cols)
        )
        .select(key, "_latest.*", *count_cols)
        .select(*df.columns, *count_cols)
    )


def with_validity_ranges(
    df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Set ``end_col`` to the day before the key's next version starts, or null for its latest one.

    Versions are ordered by ``start_col`` and then ``tiebreakers``, nulls first, in a window
    partitioned by key. Hot keys are handled separately so their versions do not overload one task.
    """
    order_by = [start_col, *tiebreakers]
    start_date = col(start_col).cast("date")
    next_start = lead(start_date).over(Window.partitionBy(key).orderBy(*order_by))
    hot_key_counts = hot_keys(df, key)
    flagged = with_hot_key_flag(df, key, hot_key_counts, "_is_hot")
    result = flagged.filter("NOT _is_hot").withColumn(end_col, date_sub(next_start, 1))
    if hot_key_counts:
        result = result.union(
            _with_hot_key_validity_ranges(
                flagged.filter("_is_hot"), key, order_by, end_col
            )
        )
    return result.drop("_is_hot")


def _with_hot_key_validity_ranges(
    df: DataFrame, key: str, order_by: Sequence[str], end_col: str
) -> DataFrame:
    """Compute hot keys' validity ranges in stages: per day and salt bucket, per day, then per key.

    A version superseded on the same day is flagged and partitioned separately in later stages.
    Only each day's last version reaches the per-key window, so the date range bounds its size.
    """
    start_date = col(order_by[0]).cast("date")
    df = df.withColumns(
        {
            "_slice": salt_column(order_by, get_shuffle_partitions(df.sparkSession)),
            "_is_finished": lit(False),
        }
    )
    is_superseded = col("_is_finished")
    superseded_bucket = when(is_superseded, struct(start_date, "_slice"))

    def build_window(*partition_by: Column | str) -> WindowSpec:
        return Window.partitionBy(key, superseded_bucket, *partition_by).orderBy(
            *order_by
        )

    for window in (build_window(start_date, "_slice"), build_window(start_date)):
        has_next_version = lead(lit(True), default=False).over(window)
        df = df.withColumn("_is_finished", is_superseded | has_next_version)
    next_start = when(is_superseded, start_date).otherwise(
        lead(start_date).over(build_window())
    )
    return df.withColumn(end_col, date_sub(next_start, 1)).drop(
        "_slice", "_is_finished"
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions, whose ``end_col`` is null."""
    return df.filter(col(end_col).isNull())


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` to each row of ``df`` from its key's latest change on or before its date.

    Both inputs must have at most one row per key and date. They are unioned and forward filled in
    a per-key window bounded by the date range, which avoids joining a row to all its key's changes.
    """
    key_window = Window.partitionBy(key).orderBy(
        date_col, col("_is_change").desc_nulls_last()
    )
    fill_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid_changes = changes.dropna(subset=[key, date_col]).select(
        key, date_col, value_col
    )
    return (
        df.unionByName(
            valid_changes.withColumn("_is_change", lit(True)), allowMissingColumns=True
        )
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .filter(col("_is_change").isNull())
        .drop("_is_change")
    )
