"""Table size checks for choosing a join strategy, and partition sizing helpers."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from starmart.functions.arithmetic import sum_or_zero
from starmart.operators.skew import get_shuffle_partitions

# Spark compares its broadcast threshold with compressed file sizes. A table's measured,
# uncompressed size may be this many times larger: 160 MB with Spark's default.
UNCOMPRESSED_ALLOWANCE = 16
WORD_BYTES = 8
# Maximum uncompressed build-side size per task, because a join's hash table cannot spill to disk.
HASHED_BYTES_PER_TASK = 64 * 2**20
# AQE coalesces partitions by the size of both sides, so a much smaller build side stays small.
HASH_TABLE_SIZE_RATIO = 3


def get_broadcast_limit(table: DataFrame) -> int:
    """Return the session's broadcast limit in uncompressed bytes (see ``measure_size``)."""
    return _get_auto_broadcast_threshold(table) * UNCOMPRESSED_ALLOWANCE


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within what ``spark.sql.autoBroadcastJoinThreshold`` allows.

    The optimizer's estimate can only rule a table out, since small files may hold large rows.
    """
    limit = get_broadcast_limit(table)
    return estimate_size(table) <= limit and measure_size(table) <= limit


def fits_hash_join(lookup: DataFrame, rows: DataFrame) -> bool:
    """Check whether ``lookup`` fits in memory for a shuffled hash join to materialized ``rows``."""
    limit = HASHED_BYTES_PER_TASK * get_shuffle_partitions(lookup.sparkSession)
    is_much_smaller = HASH_TABLE_SIZE_RATIO * estimate_size(lookup) <= estimate_size(
        rows
    )
    return is_much_smaller and measure_size(lookup) <= limit


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join if a low size estimate could auto-broadcast an oversized table."""
    may_auto_broadcast = estimate_size(table) <= get_broadcast_limit(table)
    return table.hint("merge") if may_auto_broadcast else table


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table is small enough; otherwise prevent auto-broadcast."""
    return broadcast(table) if fits_broadcast(table) else prevent_broadcast(table)


def measure_size(table: DataFrame) -> int:
    """Compute the uncompressed bytes: one word per row and field, plus variable-length data."""
    return table.agg(total_size_expr(table)).first()[0]


def total_size_expr(table: DataFrame) -> Column:
    """Build the aggregate expression that ``measure_size`` evaluates."""
    row_size = lit(WORD_BYTES * (1 + len(table.columns)))
    for field in table.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType | MapType | StructType):
            row_size += coalesce(octet_length(to_json(field.name)), lit(0))
    return sum_or_zero(row_size)


def min_shuffle_partitions(spark: SparkSession, tasks: int) -> AbstractContextManager:
    """Temporarily use at least ``tasks`` shuffle partitions. AQE still coalesces small ones."""
    if get_shuffle_partitions(spark) >= tasks:
        return nullcontext()
    return _override_conf(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", tasks
    )


def max_partition_bytes(spark: SparkSession, task_bytes: int) -> AbstractContextManager:
    """Temporarily cap the partition size of the session's file scans at ``task_bytes``."""
    if _get_split_size(spark) <= task_bytes:
        return nullcontext()
    return _override_conf(spark, "spark.sql.files.maxPartitionBytes", task_bytes)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


# PySpark does not expose parsed size configs or plan statistics, so these are read from the JVM.
def _get_split_size(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _get_auto_broadcast_threshold(table: DataFrame) -> int:
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_size(table: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes (total file size for a file-backed table)."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
