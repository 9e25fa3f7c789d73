"""Run suites of data quality checks or analyses against one release and persist the results."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame

from starmart.concurrency import run_concurrently
from starmart.jobs.gold import STAR_OBJECTS, published_star
from starmart.operators.summaries import labelled, union_all
from starmart.plans import analytics, exploration, quality
from starmart.plans.profiling import table_size
from starmart.plans.star import Star
from starmart.session import create_small_dataframe
from starmart.sources import feeds
from starmart.storage.scratch import discarding_intermediates
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse

# Maps each output table name to the function that computes it.
Suite = Mapping[str, Callable[[], DataFrame]]

SILVER_SUMMARY = "quality.silver_summary"
GOLD_SUMMARY = "quality.gold_summary"
SUMMARY_SCHEMAS = {
    SILVER_SUMMARY: "check_name string, findings bigint, status string",
    GOLD_SUMMARY: (
        "check_name string, object_name string, rows_checked bigint, findings bigint, status string"
    ),
}


def check_silver(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run the silver checks, write their findings to ``quality.<check>``, and return a summary.

    Findings never raise an error. The five checks that list the values of coded columns are for
    manual review, so they neither pass nor fail.
    """
    release = warehouse.latest()
    checks = quality.build_silver_checks(
        cache(lambda feed: warehouse.read(feed.silver, release)),
        warehouse.read(feeds.SALES.bronze, release),
        as_of,
    )
    tables, finding_counts = _stage_suite_results(warehouse, "quality", checks)
    summary = [
        {
            "check_name": check,
            "findings": count,
            "status": (
                "listed" if check in quality.DOMAINS else _get_check_status(count)
            ),
        }
        for check, count in finding_counts.items()
    ]
    return _publish_with_summary(warehouse, tables, SILVER_SUMMARY, summary)


def check_gold(warehouse: Warehouse, sales: DataFrame | None = None) -> DataFrame:
    """Run the gold checks, write their findings to ``quality.<check>``, and return a summary.

    ``fact_extra_rows`` measures join fan-out from duplicate natural keys: the fact table's row
    count minus that of its source, ``sales``, which defaults to the silver sales table.
    """
    release = warehouse.latest()
    star = published_star(warehouse, release)
    with discarding_intermediates(warehouse.spark):
        tables, finding_counts = _stage_suite_results(
            warehouse, "quality", quality.build_gold_checks(star)
        )

    dfs_to_count = {name: getattr(star, name) for name in STAR_OBJECTS}
    dfs_to_count["sales"] = (
        warehouse.read(feeds.SALES.silver, release) if sales is None else sales
    )
    counts = run_concurrently(
        warehouse.spark, [df.count for df in dfs_to_count.values()]
    )
    row_counts = dict(zip(dfs_to_count, counts, strict=True))
    finding_counts["fact_extra_rows"] = row_counts["fact_sales"] - row_counts["sales"]

    dimension_by_check = {
        check: dimension for check, (dimension, _) in quality.DIMENSION_KEYS.items()
    }
    summary = [
        {
            "check_name": check,
            "object_name": dimension_by_check.get(check, "fact_sales"),
            "rows_checked": row_counts[dimension_by_check.get(check, "fact_sales")],
            "findings": count,
            "status": _get_check_status(count),
        }
        for check, count in finding_counts.items()
    ]
    return _publish_with_summary(warehouse, tables, GOLD_SUMMARY, summary)


def exploration_suite(star: Star, as_of: date) -> Suite:
    """Build the exploratory suite for a star schema: date ranges, counts, totals and rankings."""
    star_analyses = [
        exploration.key_metrics,
        exploration.order_and_product_counts,
        exploration.customers_by_country,
        exploration.customers_by_gender,
        exploration.products_by_category,
        exploration.average_cost_by_category,
        exploration.revenue_by_category,
        exploration.revenue_by_customer,
        exploration.items_sold_by_country,
        exploration.top_products,
        exploration.bottom_products,
    ]
    return {
        "order_date_range": partial(exploration.order_date_range, star.fact_sales),
        "customer_age_range": partial(
            exploration.customer_age_range, star.customers, as_of
        ),
        **{analysis.__name__: partial(analysis, star) for analysis in star_analyses},
    }


def analytics_suite(star: Star) -> Suite:
    """Build the analytics suite: trends, running totals, performance, shares and segments."""
    analyses = [
        analytics.monthly_sales_trend,
        analytics.cumulative_sales,
        analytics.product_yearly_performance,
        analytics.category_share,
        analytics.product_cost_segments,
        analytics.customer_segments,
    ]
    return {analysis.__name__: partial(analysis, star) for analysis in analyses}


def run_analyses(star: Star, target: Warehouse, as_of: date) -> DataFrame:
    """Write both suites' results to ``analysis.<name>`` and return the published tables' sizes."""
    suites = {
        "exploration": exploration_suite(star, as_of),
        "analytics": analytics_suite(star),
    }
    tables, _ = _stage_suite_results(
        target, "analysis", {**suites["exploration"], **suites["analytics"]}
    )
    target.publish(tables)
    return union_all(
        labelled(
            table_size(target.read(f"analysis.{name}")), suite=suite, analysis=name
        )
        for suite, analyses in suites.items()
        for name in analyses
    ).select("suite", "analysis", "row_count", "column_count")


def _stage_suite_results(
    warehouse: Warehouse, layer: str, suite: Suite
) -> tuple[dict[str, Table], dict[str, int]]:
    """Stage all results concurrently. Return the tables by qualified name and their row counts."""

    def stage_result(name: str) -> tuple[Table, int]:
        return warehouse.stage_counted(f"{layer}.{name}", suite[name]())

    tables, row_counts = {}, {}
    staged = run_concurrently(
        warehouse.spark, [partial(stage_result, name) for name in suite]
    )
    for name, (table, count) in zip(suite, staged, strict=True):
        tables[f"{layer}.{name}"], row_counts[name] = table, count
    return tables, row_counts


def _get_check_status(finding_count: int) -> str:
    return "passed" if finding_count == 0 else "failed"


def _publish_with_summary(
    warehouse: Warehouse,
    tables: dict[str, Table],
    summary_name: str,
    summary: list[dict],
) -> DataFrame:
    summary_df = create_small_dataframe(
        warehouse.spark, summary, SUMMARY_SCHEMAS[summary_name]
    ).coalesce(1)
    warehouse.publish(
        {**tables, summary_name: warehouse.stage(summary_name, summary_df)}
    )
    return warehouse.read(summary_name)
