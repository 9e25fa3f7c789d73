"""Streaming jobs on sales lines. They apply the same rules as the batch loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    current_timestamp,
    explode,
    greatest,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from starmart.concurrency import run_concurrently
from starmart.functions.arithmetic import sum_or_zero
from starmart.functions.dates import month_start
from starmart.jobs.bronze import stage_parsed
from starmart.jobs.gold import (
    EMPTY_FACT,
    FACT,
    FACT_PARTITION_EXPR,
    join_published_dimensions,
)
from starmart.jobs.reports import REPORT_KEYS, report_day, stage_report_changes
from starmart.jobs.silver import create_silver_tables
from starmart.plans import quality, silver
from starmart.sources.csv_files import REJECT_COLUMNS, parse_lines
from starmart.sources.feeds import SALES
from starmart.storage.merge import stage_in_parts
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse
from starmart.streaming.sink import publish_batches

MONTHLY_SALES = "live.monthly_sales"
DAILY_VIOLATIONS = "live.sales_violations"
SALES_FINDINGS = "live.sales_findings"


def ingest_sales_files(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append cleansed CSV lines to silver sales with a load timestamp and quarantine rejects."""
    create_silver_tables(warehouse, [SALES])
    warehouse.define({SALES.quarantine: Table(dict.fromkeys(REJECT_COLUMNS, "string"))})

    def stage_batch(parsed: DataFrame) -> dict[str, Table]:
        cleansed = silver.with_load_time(silver.sales(parsed))
        accepted, rejected = stage_parsed(warehouse, SALES.silver, cleansed)
        if partition_expr := warehouse.table(SALES.silver).part_by:
            accepted_df = accepted.scan(warehouse.spark)
            accepted = stage_in_parts(
                warehouse, SALES.silver, accepted_df, partition_expr
            )
        return {
            SALES.silver: warehouse.table(SALES.silver).plus(accepted),
            SALES.quarantine: warehouse.table(SALES.quarantine).plus(rejected),
        }

    return publish_batches(
        parse_lines(lines, SALES), warehouse, SALES.silver, stage_batch
    )


def extend_fact(raw_sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append sales lines to the fact table, looking up keys in the currently published dimensions.

    Published reports are updated in the same release for the batch's customers and products.
    A batch larger than the existing fact table triggers a full refresh, which is cheaper then.
    """
    warehouse.define({FACT: EMPTY_FACT})

    def stage_batch(sales: DataFrame) -> dict[str, Table]:
        staged = stage_in_parts(
            warehouse,
            FACT,
            join_published_dimensions(warehouse, sales),
            FACT_PARTITION_EXPR,
        )
        star_tables = {FACT: warehouse.table(FACT).plus(staged)}
        new_facts = staged.scan(warehouse.spark)
        full_refresh = new_facts.count() > warehouse.read(FACT).count()
        changed_keys = (
            None if full_refresh else dict.fromkeys(REPORT_KEYS.values(), new_facts)
        )
        return star_tables | stage_report_changes(
            warehouse, star_tables, changed_keys, report_day(warehouse)
        )

    return publish_batches(silver.sales(raw_sales), warehouse, FACT, stage_batch)


def track_monthly_sales(raw_sales: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain monthly line counts, sales, quantities and exact distinct customer counts.

    A single stateful aggregation holds one row per month and one per (month, customer). Customer
    rows that first appear in the current batch are added to their month's distinct count.
    """
    customer_rollup_keys = array_distinct(array(lit(None), "sls_cust_id"))
    aggregates = {
        "line_count": count("*"),
        "total_sales": F.sum("sls_sales"),
        "total_quantity": F.sum("sls_quantity"),
    }
    updates = (
        silver.sales(raw_sales)
        .filter(col("sls_order_dt").isNotNull())
        .withColumn("customer", explode(customer_rollup_keys))
        .withColumn("batch_time", current_timestamp())
        .groupBy(month_start("sls_order_dt").alias("order_month"), "customer")
        .agg(
            *(expr.alias(name) for name, expr in aggregates.items()),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    metric_types = dict.fromkeys([*aggregates, "total_customers"], "bigint")
    warehouse.define({MONTHLY_SALES: Table({"order_month": "date", **metric_types})})

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        is_month_total = col("customer").isNull()
        # A month's line count only increases, so the max struct holds its latest totals.
        latest_totals = F.max(when(is_month_total, struct(*aggregates)))
        customer_count = sum_or_zero("total_customers") + count_if(
            ~is_month_total & col("is_new")
        )
        monthly_totals = (
            batch_df.unionByName(
                warehouse.read(MONTHLY_SALES), allowMissingColumns=True
            )
            .groupBy("order_month")
            .agg(
                *(latest_totals[name].alias(name) for name in aggregates),
                customer_count.alias("total_customers"),
            )
        )
        return {MONTHLY_SALES: warehouse.stage(MONTHLY_SALES, monthly_totals)}

    return publish_batches(
        updates, warehouse, MONTHLY_SALES, stage_batch, output_mode="update"
    )


def monitor_sales_quality(
    raw_sales: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Run the three sales quality checks, recording daily violation counts and the failing rows."""
    violations = {
        "bad_due_date": quality.has_invalid_due_date("raw.sls_due_dt").eqNullSafe(True),
        "bad_date_order": quality.has_invalid_date_order().eqNullSafe(True),
        "bad_arithmetic": quality.has_invalid_sales_measures(),
    }
    checked = (
        silver.sales_with_raw(raw_sales)
        .withColumns(violations)
        .select(col("sls_order_dt").alias("order_date"), "raw.*", *violations)
    )
    has_violation = greatest(*violations)
    counts = {
        "line_count": count("*"),
        **{name: count_if(name) for name in violations},
        "bad_lines": count_if(has_violation),
    }
    warehouse.define(
        {
            DAILY_VIOLATIONS: Table(
                {"order_date": "date", **dict.fromkeys(counts, "bigint")}
            ),
            SALES_FINDINGS: Table(dict(checked.dtypes)),
        }
    )

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        daily_counts = (
            batch_df.groupBy("order_date")
            .agg(*(expr.alias(name) for name, expr in counts.items()))
            .unionByName(warehouse.read(DAILY_VIOLATIONS))
            .groupBy("order_date")
            .agg(*(F.sum(name).alias(name) for name in counts))
        )
        writes = {
            DAILY_VIOLATIONS: partial(warehouse.stage, DAILY_VIOLATIONS, daily_counts),
            SALES_FINDINGS: partial(
                warehouse.stage_append, SALES_FINDINGS, batch_df.filter(has_violation)
            ),
        }
        return dict(
            zip(writes, run_concurrently(warehouse.spark, writes.values()), strict=True)
        )

    return publish_batches(checked, warehouse, DAILY_VIOLATIONS, stage_batch)
