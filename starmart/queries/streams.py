"""Queries that run each streaming job on an extract and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.gold import DIMENSIONS, EMPTY_FACT, FACT, REPORTS
from starmart.jobs.reports import refresh_reports
from starmart.operators.summaries import labelled
from starmart.plans.silver import LOAD_TIME_COLUMN
from starmart.queries.inputs import (
    EXTRACT_DATE,
    restore_csv_files,
    create_empty_warehouse,
    create_gold_warehouse,
)
from starmart.sources.csv_files import stream_lines
from starmart.sources.extract import Extract
from starmart.sources.feeds import CUSTOMERS, SALES
from starmart.streaming import customers, sales
from starmart.streaming.sink import run_available_now


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sales CSV files into silver, validating and cleansing them on arrival."""
    warehouse = create_empty_warehouse(spark)
    lines = stream_lines(spark, restore_csv_files(spark, data_dir, [SALES]), SALES)
    run_available_now(sales.ingest_sales_files(lines, warehouse))
    return warehouse.published(SALES.silver).drop(LOAD_TIME_COLUMN)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table by joining streamed sales lines to the published dimensions."""
    warehouse = create_gold_warehouse(spark, data_dir, DIMENSIONS)
    run_available_now(
        sales.extend_fact(Extract(spark, data_dir).stream(SALES), warehouse)
    )
    return warehouse.published(FACT)


def stream_reports(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Stream sales into an empty fact table and return the union of both updated reports."""
    warehouse = create_gold_warehouse(spark, data_dir, DIMENSIONS, as_of)
    warehouse.define({FACT: EMPTY_FACT})
    refresh_reports(warehouse, as_of)
    run_available_now(
        sales.extend_fact(Extract(spark, data_dir).stream(SALES), warehouse)
    )
    first_report, second_report = (
        labelled(warehouse.published(f"gold.{name}"), object_name=name)
        for name in REPORTS
    )
    return first_report.unionByName(second_report, allowMissingColumns=True)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed sales by month, counting late-arriving lines in their order month."""
    warehouse = create_empty_warehouse(spark)
    run_available_now(
        sales.track_monthly_sales(Extract(spark, data_dir).stream(SALES), warehouse)
    )
    return warehouse.published(sales.MONTHLY_SALES)


def stream_sales_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three sales quality checks on the stream and count violations by order date."""
    warehouse = create_empty_warehouse(spark)
    run_available_now(
        sales.monitor_sales_quality(Extract(spark, data_dir).stream(SALES), warehouse)
    )
    return warehouse.published(sales.DAILY_VIOLATIONS)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CRM records into silver, keeping each customer's latest regardless of arrival order."""
    warehouse = create_empty_warehouse(spark)
    run_available_now(
        customers.track_latest_customers(
            Extract(spark, data_dir).stream(CUSTOMERS), warehouse
        )
    )
    return warehouse.published(CUSTOMERS.silver).drop(LOAD_TIME_COLUMN)


def stream_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchasing customer's spend, lifespan and segment from streamed sales."""
    warehouse = create_empty_warehouse(spark)
    run_available_now(
        customers.track_customer_segments(
            Extract(spark, data_dir).stream(SALES), warehouse
        )
    )
    return warehouse.published(customers.CUSTOMER_SEGMENTS)
