"""Compute multiple exact distinct counts per key with a single shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from starmart.operators.skew import (
    SALT,
    SALT_BUCKETS_PER_TASK,
    hot_keys,
    get_shuffle_partitions,
)


def distinct_subtotals(
    df: DataFrame, key: str, distinct: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized DataFrame by key, salting hot keys.

    A hot key yields one row per salt bucket, and its distinct counts are additive across them.
    ``distinct`` maps output names to columns whose distinct values are counted. Any additional
    ``aggregates`` must ignore nulls and must not reference those columns.
    """
    hot_values = hot_keys(df, key)
    in_hot_values = col(key).isin([value for value in hot_values if value is not None])
    is_hot = (
        (isnull(key) | in_hot_values)
        if None in hot_values
        else (isnotnull(key) & in_hot_values)
    )
    # Spark rebuilds a set in each aggregation phase, whereas a list is hashed only once at the end.
    counts = (
        size(array_distinct(collect_list(column))).alias(name)
        for name, column in distinct.items()
    )
    # Repartition first: map-side aggregation would barely reduce the rows and would spill most.
    # Grouping by a single numeric key, without a salt column, lets Spark use radix sort.
    subtotals_df = (
        df.filter(~is_hot).repartition(key).groupBy(key).agg(*counts, *aggregates)
    )
    if not hot_values:
        return subtotals_df
    return subtotals_df.union(
        _salted_subtotals(df.filter(is_hot), key, distinct, *aggregates)
    )


def _salted_subtotals(
    df: DataFrame, key: str, distinct: Mapping[str, str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and salt, replicating each row once per counted column.

    The salt is a hash of the counted value, so no value appears in two buckets. Only the first copy
    retains the row's other columns.
    """
    distinct_columns = list(distinct.values())
    num_partitions = get_shuffle_partitions(df.sparkSession)
    other_columns = [
        name for name in df.columns if name != key and name not in distinct_columns
    ]
    copy_indices = dict.fromkeys(other_columns, 0) | {
        name: i for i, name in enumerate(distinct_columns)
    }
    masked_columns = (
        when(col("_copy") == i, col(name)).alias(name)
        for name, i in copy_indices.items()
    )
    # Duplicates of one value can dominate a bucket, so use a set to keep the buffer small.
    counts = (
        size(collect_set(column)).alias(name) for name, column in distinct.items()
    )
    return (
        df.withColumn("_copy", explode(lit(list(range(len(distinct_columns))))))
        .select(key, *masked_columns)
        .withColumn(
            SALT,
            pmod(
                xxhash64(*distinct_columns), lit(SALT_BUCKETS_PER_TASK * num_partitions)
            ),
        )
        .repartition(key, SALT)
        .groupBy(key, SALT)
        .agg(*counts, *aggregates)
        .drop(SALT)
    )
