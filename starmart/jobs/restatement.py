"""Incrementally maintain the monthly sales summary, recomputing only months affected by merges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_distinct, expr, lit, when

from starmart.functions.arithmetic import sum_or_zero
from starmart.functions.dates import month_start
from starmart.jobs.deliveries import SALES_PARTS
from starmart.operators.summaries import labelled, union_all
from starmart.sources.feeds import SALES
from starmart.storage.merge import partition_by_month
from starmart.storage.warehouse import Warehouse

SUMMARY_TABLE = "gold.monthly_sales"
METRICS = ("lines", "sales", "customers")

_SUMMARY_RELEASE_KEY = "monthly_sales_release"


def restate_monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Update the summary from silver sales and return the months that changed.

    The summary's source release is recorded, so any number of merges can occur between runs.
    The first run, and the first run after a full reload, computes every month.
    """
    release = warehouse.latest()
    sales = warehouse.table(SALES.silver, release)
    prev_release = warehouse.release(release.notes.get(_SUMMARY_RELEASE_KEY, 0))
    prev_sales = prev_release.tables.get(SALES.silver)

    if prev_sales and prev_sales.part_by == sales.part_by == SALES_PARTS:
        changed_months = sales.parts_changed_since(prev_sales)
        is_current = (
            ~expr(partition_by_month("order_month")).cast("string").isin(changed_months)
        )
        recomputed_df = _aggregate_monthly_sales(
            sales.only(changed_months).scan(warehouse.spark)
        )
    else:
        is_current = lit(False)
        recomputed_df = _aggregate_monthly_sales(sales.scan(warehouse.spark))

    before_df = (
        warehouse.read(SUMMARY_TABLE, release) if prev_sales else recomputed_df.limit(0)
    )
    summary = warehouse.stage(
        SUMMARY_TABLE, before_df.filter(is_current).unionByName(recomputed_df)
    )
    warehouse.publish(
        {SUMMARY_TABLE: summary}, {_SUMMARY_RELEASE_KEY: release.number}, release
    )
    return _diff_summaries(before_df, summary.scan(warehouse.spark))


def _aggregate_monthly_sales(sales_df: DataFrame) -> DataFrame:
    return sales_df.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        count("*").alias("lines"),
        sum_or_zero("sls_sales").alias("sales"),
        count_distinct("sls_cust_id").alias("customers"),
    )


def _diff_summaries(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return before and after metrics for each changed month, treating missing months as zeros."""
    versions = {"before": before_df, "after": after_df}

    def sum_metric(metric: str, version: str) -> Column:
        value = sum_or_zero(when(col("version") == version, col(metric)))
        return value.alias(f"{metric}_{version}")

    comparison_df = (
        union_all(labelled(df, version=version) for version, df in versions.items())
        .groupBy("order_month")
        .agg(
            *(sum_metric(metric, version) for metric in METRICS for version in versions)
        )
    )
    old, new = (
        array(*(f"{metric}_{version}" for metric in METRICS)) for version in versions
    )
    return comparison_df.filter(old != new)
