"""Queries for end-to-end loads, load recovery and the resulting warehouse metadata."""

from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starmart.jobs import bronze, gold, inventory, refresh, silver, suites
from starmart.jobs.runs import LoadRejectedError, LoadRun, LoadStopped, get_last_audit
from starmart.operators.summaries import labelled, union_all
from starmart.plans.reports import report_customers
from starmart.plans.silver import LOAD_TIME_COLUMN
from starmart.queries import inputs
from starmart.queries.inputs import EXTRACT_DATE
from starmart.sources.archive import archived_lines
from starmart.sources.extract import Extract
from starmart.sources.feeds import CUSTOMERS, FEEDS, LOCATIONS
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

EXTRACT_TIME = datetime.fromisoformat(EXTRACT_DATE.isoformat())


def refresh_warehouse(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Rebuild and validate all layers from CSV; return one row for each of the 17 objects."""
    warehouse = inputs.create_empty_warehouse(spark)
    with suppress(LoadRejectedError):
        refresh.refresh(warehouse, inputs.restore_csv_files(spark, data_dir), as_of)
    return inventory.build_refresh_report(warehouse)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six CSV feeds with the default error limit; return one audit row per table."""
    warehouse = inputs.create_empty_warehouse(spark)
    with suppress(LoadRejectedError):
        bronze.load_bronze(
            LoadRun.start(warehouse), inputs.restore_csv_files(spark, data_dir)
        )
    return _read_bronze_audit(warehouse).drop("attempt")


def resume_bronze_load(
    spark: SparkSession, data_dir: str, first_limit: int = 5
) -> DataFrame:
    """Load bronze with a strict error limit, resume with the default and return both audits."""
    warehouse = inputs.create_empty_warehouse(spark)
    source_dir = inputs.restore_csv_files(spark, data_dir)
    with suppress(LoadRejectedError):
        bronze.load_bronze(LoadRun.start(warehouse), source_dir, max_errors=first_limit)

    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    with suppress(LoadRejectedError):
        bronze.load_bronze(LoadRun.resume(reopened_warehouse), source_dir)
    return _read_bronze_audit(reopened_warehouse)


def load_silver(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Load all six silver tables; return each table's audit row and count of timestamped rows."""
    warehouse = inputs.create_silver_warehouse(spark, data_dir, as_of=as_of)
    timestamp_counts = union_all(
        warehouse.read(feed.silver).agg(
            lit(feed.table).alias("table_name"),
            count(LOAD_TIME_COLUMN).alias("rows_stamped"),
        )
        for feed in FEEDS
    )
    return (
        get_last_audit(warehouse)
        .join(timestamp_counts, "table_name")
        .select(
            "step", "table_name", "status", "rows_read", "rows_written", "rows_stamped"
        )
    )


def publish_gold(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Load silver, publish gold from it and return control totals as seen by SQL readers."""
    warehouse = inputs.create_full_warehouse(spark, data_dir, as_of=as_of)
    return inventory.compute_gold_totals(warehouse, count_keys=True)


def refresh_after_stop(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return star schema control totals before, during and after a simulated refresh interruption.

    The star schema is first built from the archived feeds, then refreshed from the typed tables.
    The refresh stops before the fact table and is resumed from a new ``Warehouse`` instance.
    """
    extract = Extract(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)

    def snapshot_totals(phase: str) -> DataFrame:
        totals = inventory.compute_gold_totals(warehouse, gold.STAR_OBJECTS)
        return materialize(labelled(totals, moment=phase))

    initial_run = LoadRun.start(warehouse)
    bronze.load_lines(
        initial_run, partial(archived_lines, extract.archive()), max_errors=None
    )
    silver.load_silver(initial_run, as_of)
    gold.publish_gold(initial_run, as_of)
    initial_totals = snapshot_totals("before")

    with suppress(LoadStopped):
        refresh.refresh_from_extract(
            warehouse, extract, as_of, check=False, stop_before=gold.FACT
        )
    stopped_totals = snapshot_totals("stopped")

    refresh.resume_refresh(Warehouse(spark, warehouse.root, warehouse.prefix))
    return union_all([initial_totals, stopped_totals, snapshot_totals("restarted")])


def run_analyses(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Run both analysis suites on one published star schema; return one row per stored result."""
    warehouse = inputs.create_gold_warehouse(spark, data_dir, gold.STAR_OBJECTS, as_of)
    return suites.run_analyses(gold.published_star(warehouse), warehouse, as_of)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the typed tables and return the stored audit log, excluding IDs and timings."""
    warehouse = inputs.create_empty_warehouse(spark)
    refresh.refresh_from_extract(
        warehouse, Extract(spark, data_dir), EXTRACT_DATE, check=False
    )
    return get_last_audit(warehouse).select(
        "layer", "step", "table_name", "status", "rows_written", "error"
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers after overwriting archived data with the extract's typed data."""
    extract = Extract(spark, data_dir)
    warehouse = inputs.create_empty_warehouse(spark)
    initial_run = LoadRun.start(warehouse)
    read_archive = partial(archived_lines, extract.archive())
    bronze.load_lines(initial_run, read_archive, max_errors=None, tables=[CUSTOMERS])
    silver.load_silver(initial_run, EXTRACT_DATE, [CUSTOMERS])

    bronze.attach_extract(warehouse, extract, [CUSTOMERS])
    silver.load_silver(LoadRun.start(warehouse), EXTRACT_DATE, [CUSTOMERS])
    return warehouse.published(CUSTOMERS.silver).drop(LOAD_TIME_COLUMN)


def load_stamp(
    spark: SparkSession, data_dir: str, loaded_at: datetime = EXTRACT_TIME
) -> DataFrame:
    """Load and return silver locations with ``loaded_at`` as each row's load timestamp."""
    warehouse = inputs.create_empty_warehouse(spark)
    bronze.attach_extract(warehouse, Extract(spark, data_dir), [LOCATIONS])
    silver.load_silver(LoadRun.start(warehouse), EXTRACT_DATE, [LOCATIONS], loaded_at)
    return warehouse.published(LOCATIONS.silver)


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a customer report view that totals customers and sales by segment and age group."""
    warehouse = inputs.create_empty_warehouse(spark)
    report = report_customers(inputs.build_star(spark, data_dir), EXTRACT_DATE)
    warehouse.replace("gold.report_customers", report)

    gold_schema = warehouse.catalog.sql_name("gold")
    spark.sql(f"""
        CREATE OR REPLACE VIEW {gold_schema}.segment_sales AS
        SELECT customer_segment, age_group,
            count(customer_key) AS total_customers, sum(total_sales) AS total_sales
        FROM {gold_schema}.report_customers
        GROUP BY customer_segment, age_group
    """)
    return warehouse.published("gold.segment_sales")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list every table and view with its column and row counts."""
    return inventory.table_inventory(inputs.create_full_warehouse(spark, data_dir))


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list every column with its data type and null count."""
    return inventory.column_inventory(inputs.create_full_warehouse(spark, data_dir))


def _read_bronze_audit(warehouse: Warehouse) -> DataFrame:
    rows_loaded = col("rows_written").alias("rows_loaded")
    return get_last_audit(warehouse).select(
        "attempt", "step", "table_name", "status", rows_loaded, "rows_rejected"
    )
