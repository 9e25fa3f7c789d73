"""Global row numbering in sort order, without moving all data to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.functions.arithmetic import sum_or_zero
from starmart.storage.scratch import materialize


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    running_totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Prepend ``output_col``, which numbers the rows from 1 to n in the given sort order.

    Rows are range partitioned, sorted and materialized, so their partition and position are stable
    under recomputation. A row number is that position plus the row counts of preceding partitions;
    only one summary row per partition is collected. Only exact duplicates may tie on ``order_by``.

    ``running_totals`` maps output columns to the integer columns to compute cumulative sums of.
    """
    running_totals = running_totals or {}
    partitioned = materialize(
        # The source partition ID lets a large group of duplicates span several range partitions.
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    stats_df = partitioned.groupBy("_range").agg(
        count("*").alias("_rows"),
        F.min("_position").alias("_start"),
        *(
            sum_or_zero(measure).alias(total_col)
            for total_col, measure in running_totals.items()
        ),
    )
    stats = {row["_range"]: row for row in stats_df.collect()}

    def get_partition_stats(metric: str) -> list[int]:
        return [
            stats[i][metric] if i in stats else 0
            for i in range(max(stats, default=0) + 1)
        ]

    def get_partition_value(values: list[int]) -> Column:
        return get(lit(values).cast("array<bigint>"), "_range")

    def get_partition_offset(metric: str) -> Column:
        return get_partition_value(
            list(accumulate(get_partition_stats(metric), initial=0))
        )

    local_row_number = (
        col("_position") - get_partition_value(get_partition_stats("_start")) + 1
    )
    window = Window.partitionBy("_range").orderBy("_position")
    total_exprs = [
        (
            get_partition_offset(total_col)
            + F.sum(coalesce(measure, lit(0))).over(window)
        ).alias(total_col)
        for total_col, measure in running_totals.items()
    ]
    row_number = get_partition_offset("_rows") + local_row_number
    return partitioned.select(row_number.alias(output_col), *df.columns, *total_exprs)
