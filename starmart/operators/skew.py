"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 5
# Salt buckets are hash partitioned, so several are needed per task to balance the load.
SALT_BUCKETS_PER_TASK = 4

SALT = "_salt"

# Maps each hot key to its estimated row count.
HotKeys = dict[Any, float]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(
    rows: DataFrame, key: str, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition about ``row_count`` rows by key, leaving room in each partition for fan-out.

    Spark would otherwise size partitions by the much smaller compressed input to the fan-out.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, row_count // rows_per_task + 1), key)


def hot_keys(rows: DataFrame, key: str, unique_by: str | None = None) -> HotKeys:
    """Find the keys, including null, that would each fill over half an average shuffle partition.

    There are at most two per partition. Counts are estimated from a sample, which only affects
    data distribution: false positives and false negatives do not change query results.

    For rows deduplicated on the ``unique_by`` column, the sample is a filter on its hash. Spark
    pushes that filter down to the scan instead of repeating the full deduplication.
    """
    if unique_by:
        sampled = rows.filter(
            xxhash64(unique_by).between(0, int(SAMPLE_FRACTION * 2**64))
        )
        sampled_keys = sampled.select(key)
    else:
        sampled_keys = rows.select(key).sample(SAMPLE_FRACTION, seed=0)
    max_hot_keys = 2 * get_shuffle_partitions(rows.sparkSession)
    counts = (
        sampled_keys.toDF("key")
        .rollup("key")
        .agg(grouping("key").alias("is_total"), count("*").alias("rows"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(1 + max_hot_keys)
    )
    if not counts:
        return {}
    grand_total, *top_keys = counts
    threshold = max(grand_total.rows / max_hot_keys, MIN_SAMPLED_ROWS)
    return {
        row.key: row.rows / SAMPLE_FRACTION for row in top_keys if row.rows >= threshold
    }


def with_hot_key_flag(
    rows: DataFrame, key: str, hot_values: Collection[Any], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``hot_values``, which may include null."""
    if not hot_values:
        return rows.withColumn(flag_col, lit(False))
    key_array = lit(list(hot_values)).cast(ArrayType(rows.schema[key].dataType))
    keys_df = (
        rows.sparkSession.tvf.explode(key_array)
        .toDF("_hot_key")
        .withColumn(flag_col, lit(True))
    )
    flagged = rows.join(
        broadcast(keys_df), col(key).eqNullSafe(col("_hot_key")), "left"
    )
    return flagged.drop("_hot_key").withColumn(flag_col, col(flag_col).isNotNull())


def salt_column(columns: Sequence[str], num_buckets: int) -> Column:
    """Build a uniform salt below ``num_buckets``, also spreading duplicates from different tasks.

    The salt does not depend on row order, so a task retried after an executor failure assigns
    every row to the same bucket as before.
    """
    return pmod(
        F.hash(lit(0), *columns).cast("bigint") + spark_partition_id(), lit(num_buckets)
    )


def with_salt(
    rows: DataFrame, key: str, sliced: Collection[Any], copied: Collection[Any]
) -> DataFrame:
    """Salt one side of a join, adding ``SALT`` as a second join key and an ``_is_copy`` flag.

    Rows with a key in ``sliced`` are each assigned one salt bucket; rows with a key in ``copied``
    are replicated to every bucket. Swap the two arguments for the other side of the join.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    flagged = with_hot_key_flag(
        with_hot_key_flag(rows, key, sliced, SALT), key, copied, "_is_copy"
    )
    salted = flagged.withColumn(
        SALT, when(col(SALT), salt_column(rows.columns, num_buckets)).otherwise(0)
    )
    if not copied:
        return salted
    all_buckets = sequence(lit(0), lit(num_buckets - 1))
    target_buckets = when(col("_is_copy"), all_buckets).otherwise(array(SALT))
    return salted.withColumn(SALT, explode(target_buckets))
