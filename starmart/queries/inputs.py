"""Shared query inputs: layer readers and scratch warehouses built from an extract."""

import uuid
from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.bronze import attach_extract
from starmart.jobs.gold import GOLD_OBJECTS, publish_gold, publish_gold_from
from starmart.jobs.runs import LoadRun
from starmart.jobs.silver import load_silver
from starmart.plans.silver import LayerReader, cleanse
from starmart.plans.star import DerivedStar
from starmart.sources.archive import unpack
from starmart.sources.extract import Extract
from starmart.sources.feeds import FEEDS, SALES, Feed
from starmart.storage.scratch import new_scratch_path
from starmart.storage.warehouse import Warehouse

# Default as-of date for computing ages and recency and for detecting future dates.
EXTRACT_DATE = date(2026, 1, 1)


def get_bronze_reader(spark: SparkSession, data_dir: str) -> LayerReader:
    """Return a reader for the extract's typed feeds."""
    return Extract(spark, data_dir).read


def get_silver_reader(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> LayerReader:
    """Return a reader that cleanses the extract's feeds lazily, without persisting them."""
    read_bronze = get_bronze_reader(spark, data_dir)
    return cache(lambda feed: cleanse(feed, read_bronze(feed), as_of))


def read_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's cleansed sales lines."""
    return get_silver_reader(spark, data_dir)(SALES)


def build_star(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DerivedStar:
    """Build the extract's star schema, with tables computed on demand."""
    return DerivedStar(spark, get_silver_reader(spark, data_dir, as_of))


def restore_csv_files(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Restore the extract's archived CSV files to a scratch directory and return its path."""
    output_dir = new_scratch_path(spark)
    unpack(Extract(spark, data_dir).archive(), output_dir, feeds)
    return output_dir


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse with a unique SQL name prefix."""
    return Warehouse(
        spark, new_scratch_path(spark), prefix=f"scratch_{uuid.uuid4().hex[:12]}_"
    )


def create_silver_warehouse(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed] = FEEDS,
    as_of: date = EXTRACT_DATE,
) -> Warehouse:
    """Create a scratch warehouse, attach the extract as bronze and load silver from it."""
    warehouse = create_empty_warehouse(spark)
    attach_extract(warehouse, Extract(spark, data_dir), feeds)
    load_silver(LoadRun.start(warehouse), as_of, feeds)
    return warehouse


def create_gold_warehouse(
    spark: SparkSession,
    data_dir: str,
    objects: Sequence[str] = GOLD_OBJECTS,
    as_of: date = EXTRACT_DATE,
) -> Warehouse:
    """Create a scratch warehouse with only gold objects, built directly from the extract."""
    warehouse = create_empty_warehouse(spark)
    publish_gold_from(
        LoadRun.start(warehouse),
        get_silver_reader(spark, data_dir, as_of),
        as_of,
        objects,
    )
    return warehouse


def create_full_warehouse(
    spark: SparkSession,
    data_dir: str,
    objects: Sequence[str] = GOLD_OBJECTS,
    as_of: date = EXTRACT_DATE,
) -> Warehouse:
    """Create a scratch warehouse with bronze, silver and gold layers."""
    warehouse = create_silver_warehouse(spark, data_dir, as_of=as_of)
    publish_gold(LoadRun.start(warehouse), as_of, objects)
    return warehouse
