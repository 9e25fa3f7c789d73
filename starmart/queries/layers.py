"""Queries that each write a bronze, silver or gold table and read it back by SQL name."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.bronze import load_bronze
from starmart.jobs.gold import REPORTS, STAR_OBJECTS
from starmart.jobs.runs import LoadRun
from starmart.operators.summaries import union_all
from starmart.plans.silver import LOAD_TIME_COLUMN
from starmart.queries import inputs
from starmart.queries.inputs import EXTRACT_DATE
from starmart.sources import feeds
from starmart.sources.archive import archived_lines
from starmart.sources.csv_files import parse_lines, rejected_lines
from starmart.sources.extract import ARCHIVE_TABLE, Extract

ARCHIVE_QUARANTINE = f"quarantine.{ARCHIVE_TABLE}"


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived lines that fail schema validation, with the rejection reason."""
    archive = Extract(spark, data_dir).archive()
    warehouse = inputs.create_empty_warehouse(spark)
    parsed_dfs = (
        parse_lines(archived_lines(archive, feed), feed) for feed in feeds.FEEDS
    )
    warehouse.replace(ARCHIVE_QUARANTINE, union_all(map(rejected_lines, parsed_dfs)))
    return warehouse.published(ARCHIVE_QUARANTINE)


def bronze_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM customer files into bronze, typed but not cleansed."""
    return _load_bronze_table(spark, data_dir, feeds.CUSTOMERS)


def bronze_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM product files into bronze, typed but not cleansed."""
    return _load_bronze_table(spark, data_dir, feeds.PRODUCTS)


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CRM sales files into bronze, typed but not cleansed."""
    return _load_bronze_table(spark, data_dir, feeds.SALES)


def bronze_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP location files into bronze, typed but not cleansed."""
    return _load_bronze_table(spark, data_dir, feeds.LOCATIONS)


def bronze_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ERP demographics files into bronze, typed but not cleansed."""
    return _load_bronze_table(spark, data_dir, feeds.DEMOGRAPHICS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with names trimmed and codes mapped to labels."""
    return _silver(spark, data_dir, feeds.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions with split keys, default costs, line names and derived end dates."""
    return _silver(spark, data_dir, feeds.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines with parsed dates and repaired amounts and prices."""
    return _silver(spark, data_dir, feeds.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demographics with unprefixed IDs, decoded gender and invalid birthdates nulled."""
    return _silver(spark, data_dir, feeds.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locations with ID separators removed and country names standardized."""
    return _silver(spark, data_dir, feeds.LOCATIONS)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CRM customers with their ERP birthdate and country, and consecutive surrogate keys."""
    return inputs.create_gold_warehouse(spark, data_dir, ["dim_customers"]).published(
        "gold.dim_customers"
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current products with their ERP category and consecutive surrogate keys."""
    return inputs.create_gold_warehouse(spark, data_dir, ["dim_products"]).published(
        "gold.dim_products"
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return sales lines with both dimensions' surrogate keys."""
    return inputs.create_gold_warehouse(spark, data_dir, STAR_OBJECTS).published(
        "gold.fact_sales"
    )


def report_customers(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report age group, segment, recency, totals and average spend per purchasing customer."""
    return _build_report(spark, data_dir, "report_customers", as_of)


def report_products(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Report revenue band, recency, totals and average revenue for each product with sales."""
    return _build_report(spark, data_dir, "report_products", as_of)


def _load_bronze_table(
    spark: SparkSession, data_dir: str, feed: feeds.Feed
) -> DataFrame:
    warehouse = inputs.create_empty_warehouse(spark)
    source_dir = inputs.restore_csv_files(spark, data_dir, [feed])
    load_bronze(LoadRun.start(warehouse), source_dir, max_errors=None, tables=[feed])
    return warehouse.published(feed.bronze)


def _silver(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return (
        inputs.create_silver_warehouse(spark, data_dir, [feed])
        .published(feed.silver)
        .drop(LOAD_TIME_COLUMN)
    )


def _build_report(
    spark: SparkSession, data_dir: str, name: str, as_of: date
) -> DataFrame:
    warehouse = inputs.create_empty_warehouse(spark)
    warehouse.replace(
        f"gold.{name}", REPORTS[name](inputs.build_star(spark, data_dir, as_of), as_of)
    )
    return warehouse.published(f"gold.{name}")
