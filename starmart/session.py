"""Helpers for building a Spark session and creating small DataFrames from driver-side records."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Defaults for unattended jobs. These affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting the fact table: use a shuffled hash join if every dimension partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Skip the sort when a task writes only a few partitions (facts, or a feed and its rejects).
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # List the monthly sales and fact directories on the driver instead of launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Streaming state has a row per customer, or per customer and month, and outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starmart").config(map=config).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records (e.g. audit rows) without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(spark_schema)
    )
    return spark.createDataFrame(arrow_table, spark_schema)
