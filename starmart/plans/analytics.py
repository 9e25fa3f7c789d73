"""Trend, cumulative, performance, share-of-total and segmentation analyses on the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, year

from starmart.functions.arithmetic import int_mean
from starmart.functions.dates import month_start, month_diff
from starmart.operators import summaries
from starmart.operators.checks import value_counts
from starmart.plans.bands import COST_RANGES, DEFAULT_SEGMENT_RULE, Bands, SegmentRule
from starmart.plans.star import Star


def monthly_sales_trend(star: Star) -> DataFrame:
    """Aggregate sales, distinct customers and quantity for each month with sales."""
    return (
        star.lines("order_date", "sales_amount", "customer_key", "quantity")
        .filter(col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            count_distinct("customer_key").alias("total_customers"),
            F.sum("quantity").alias("total_quantity"),
        )
        .select(year("order_month").alias("order_year"), "*")
        .orderBy("order_month")
    )


def cumulative_sales(star: Star) -> DataFrame:
    """Compute yearly sales and their running total.

    Despite its name, ``moving_average_price`` is the running sum of the yearly mean prices, which
    existing reports rely on. See ``markets.rolling_category_sales`` for a true moving average.
    """
    return (
        star.lines("order_date", "sales_amount", "price")
        .filter(col("order_date").isNotNull())
        .groupBy(trunc("order_date", "year").alias("order_date"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            int_mean("price").alias("mean_price"),
        )
        .transform(
            summaries.running_total, "order_date", "total_sales", "running_total_sales"
        )
        .transform(
            summaries.running_total, "order_date", "mean_price", "moving_average_price"
        )
        .drop("mean_price")
    )


def product_yearly_performance(star: Star) -> DataFrame:
    """Compare each product name's yearly sales to its average and its previous year with sales."""
    return (
        star.totals(
            "product_name", period="year", current_sales=(F.sum, "sales_amount")
        )
        .select(year("order_date").alias("order_year"), "product_name", "current_sales")
        .transform(
            summaries.versus_average, "product_name", "current_sales", "avg_sales"
        )
        .transform(
            summaries.versus_previous,
            "product_name",
            "order_year",
            "current_sales",
            "prev_sales",
        )
    )


def category_share(star: Star) -> DataFrame:
    """Compute each category's sales and its share of total sales."""
    sales = star.totals("category", total_sales=(F.sum, "sales_amount"))
    shares = summaries.with_share_of_total(
        sales, "total_sales", "overall_sales", "percentage_total"
    )
    return summaries.sort_by_measure_desc(shares, "total_sales")


def product_cost_segments(star: Star, ranges: Bands = COST_RANGES) -> DataFrame:
    """Count current products per cost range."""
    banded = star.products.select(ranges.label("cost").alias("cost_range"))
    counts = value_counts(banded, "cost_range", name="total_products")
    return summaries.sort_by_measure_desc(counts, "total_products")


def customer_segments(
    star: Star, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Count purchasing customers per segment.

    Undated sales count as spend here but not in the customer report, so the two can differ.
    """
    customer_totals = star.totals(
        "customer_key",
        spend=(F.sum, "sales_amount"),
        first_order=(F.min, "order_date"),
        last_order=(F.max, "order_date"),
    )
    segment = rule.segment(month_diff("first_order", "last_order"), col("spend"))
    counts = customer_totals.groupBy(segment.alias("customer_segment")).agg(
        count("customer_key").alias("total_customers")
    )
    return summaries.sort_by_measure_desc(counts, "total_customers")
