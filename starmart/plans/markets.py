"""Dashboard aggregates of sales by country, category and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    try_divide,
    unix_date,
    when,
    year,
)

from starmart.functions.arithmetic import sum_or_zero
from starmart.functions.dates import month_start
from starmart.operators.cube import exact_cube
from starmart.operators.summaries import rank_top_n
from starmart.plans.star import Star
from starmart.storage.scratch import materialize

TRAILING_DAYS = 30


def sales_dashboard_cube(star: Star) -> DataFrame:
    """Build a cube of lines, sales, units, orders and customers by year, country and category.

    The ``all_...`` flags distinguish subtotals from unknown values, since both appear as null.
    """
    lines = star.lines(
        "order_date",
        "country",
        "category",
        "order_number",
        "customer_key",
        "sales_amount",
        "quantity",
    )
    return exact_cube(
        lines.withColumn("order_year", year("order_date")),
        dimensions={
            "order_year": "all_years",
            "country": "all_countries",
            "category": "all_categories",
        },
        sums={
            "line_count": lit(1),
            "total_sales": col("sales_amount"),
            "total_quantity": col("quantity"),
        },
        distinct={"total_orders": "order_number", "total_customers": "customer_key"},
    )


def rolling_category_sales(star: Star) -> DataFrame:
    """Return daily, trailing 30-day and year-to-date sales and 30-day average price by category."""
    daily_sales = (
        star.lines("category", "order_date", "sales_amount", "price")
        .filter(col("order_date").isNotNull())
        .groupBy("category", "order_date")
        .agg(
            sum_or_zero("sales_amount").alias("day_sales"),
            F.sum("price").alias("price_sum"),
            count("price").alias("price_count"),
        )
        .withColumn("day", unix_date("order_date"))
    )
    trailing_window = (
        Window.partitionBy("category").orderBy("day").rangeBetween(1 - TRAILING_DAYS, 0)
    )
    ytd_window = Window.partitionBy("category", year("order_date")).orderBy("day")
    avg_price = try_divide(
        F.sum("price_sum").over(trailing_window),
        F.sum("price_count").over(trailing_window),
    )
    return daily_sales.withColumns(
        {
            "sales_30d": F.sum("day_sales").over(trailing_window),
            "avg_price_30d": avg_price,
        }
    ).select(
        "category",
        "order_date",
        "day_sales",
        "sales_30d",
        F.sum("day_sales").over(ytd_window).alias("sales_ytd"),
        "avg_price_30d",
    )


def top_products_by_market(star: Star, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue per country and year, with their market share.

    Sales with a null product name are not ranked, but still count toward the market total.
    """
    market_keys = ["country", "order_year"]
    revenue = materialize(
        star.lines("country", "order_date", "product_name", "sales_amount")
        .dropna(subset=["order_date", "sales_amount"])
        .groupBy("country", year("order_date").alias("order_year"), "product_name")
        .agg(F.sum("sales_amount").alias("total_revenue"))
    )
    named_products = revenue.filter(col("product_name").isNotNull())
    ranked = rank_top_n(
        named_products,
        [desc("total_revenue"), "product_name"],
        n,
        "rank_products",
        market_keys,
    )
    market_totals = revenue.groupBy(*market_keys).agg(
        F.sum("total_revenue").alias("market_size")
    )
    market_size = F.max("market_size").over(Window.partitionBy(*market_keys))
    return (
        ranked.unionByName(market_totals, allowMissingColumns=True)
        .withColumn("market_share", try_divide("total_revenue", market_size))
        .filter(col("rank_products").isNotNull())
        .select(
            *market_keys,
            "rank_products",
            "product_name",
            "total_revenue",
            "market_share"
        )
    )


def shipping_performance(star: Star) -> DataFrame:
    """Return order-to-ship lead times and counts of lines shipped late, by country and month.

    Percentiles are exact. They are computed from a histogram of lead times in days, so memory use
    does not grow with the size of a market.
    """
    market_keys = ["country", "order_month"]
    histogram = (
        star.lines("country", "order_date", "shipping_date", "due_date")
        .withColumn("days", datediff("shipping_date", "order_date"))
        .filter(col("days") >= 0)
        .groupBy("country", month_start("order_date").alias("order_month"), "days")
        .agg(
            count("*").alias("lines"),
            count_if(col("shipping_date") > col("due_date")).alias("overdue"),
        )
    )
    market_window = Window.partitionBy(*market_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "lines_so_far": F.sum("lines").over(market_window.orderBy("days")),
            "all_lines": F.sum("lines").over(market_window),
        }
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("lines_so_far") * 100 >= col("all_lines") * percent
        return F.min(when(meets_threshold, col("days")))

    return cumulative_histogram.groupBy(*market_keys).agg(
        F.sum("lines").alias("shipped_lines"),
        (F.sum(col("days") * col("lines")) / F.sum("lines")).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.sum("overdue").alias("shipped_after_due"),
    )
