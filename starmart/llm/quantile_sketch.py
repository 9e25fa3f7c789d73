"""Mergeable quantile sketches of non-negative values, represented as DataFrames.

A sketch counts values in buckets of geometrically increasing width, so every quantile estimate is
within ``RELATIVE_ERROR`` of the true value (Masson et al., "DDSketch", 2019). Counts are additive,
so results do not depend on partitioning, row order or task retries, and partial aggregation reduces
a hot key to a few hundred rows per task before the shuffle.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit, log, when

RELATIVE_ERROR = 0.01
GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-null values per group and ``bucket``. Zeros get a null bucket."""
    bucket = when(col(value_col) > 0, ceil(log(value_col) / math.log(GROWTH_FACTOR)))
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches from subgroups or separate batches into one sketch per group."""
    return sketches_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one quantile column per named rank (between 0 and 1)."""
    group_window = Window.partitionBy(*keys)
    cumulative_df = sketches_df.withColumns(
        {
            "_so_far": F.sum("count").over(group_window.orderBy("bucket")),
            "_all": F.sum("count").over(group_window),
            "_value": coalesce(
                F.pow(GROWTH_FACTOR, "bucket") * (1 - RELATIVE_ERROR), lit(0.0)
            ),
        }
    )
    quantile_columns = (
        F.min(when(col("_so_far") >= rank * col("_all"), col("_value"))).alias(name)
        for name, rank in ranks.items()
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
