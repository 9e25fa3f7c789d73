"""Analytics queries on an extract: trends, segments, markets, customers, products and estimates."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.summaries import labelled, union_all
from starmart.plans import analytics, customers, estimates, markets, products, profiling
from starmart.queries.inputs import (
    get_bronze_reader,
    create_empty_warehouse,
    read_silver_sales,
    get_silver_reader,
    build_star,
)
from starmart.sources.feeds import CUSTOMERS, FEEDS, PRODUCTS, SALES

DASHBOARD_CUBE = "gold.sales_dashboard_cube"


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, purchasing customers and quantity by month."""
    return analytics.monthly_sales_trend(build_star(spark, data_dir))


def cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly sales, their running total and the running sum of yearly average prices."""
    return analytics.cumulative_sales(build_star(spark, data_dir))


def product_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's yearly sales with its average and its previous year."""
    return analytics.product_yearly_performance(build_star(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's share of total sales."""
    return analytics.category_share(build_star(spark, data_dir))


def product_cost_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products by cost range."""
    return analytics.product_cost_segments(build_star(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in the VIP, regular and new segments."""
    return analytics.customer_segments(build_star(spark, data_dir))


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cube of dashboard metrics by year, country and category."""
    warehouse = create_empty_warehouse(spark)
    warehouse.replace(
        DASHBOARD_CUBE, markets.sales_dashboard_cube(build_star(spark, data_dir))
    )
    return warehouse.published(DASHBOARD_CUBE)


def rolling_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by category, with rolling and YTD totals and a moving average price."""
    return markets.rolling_category_sales(build_star(spark, data_dir))


def top_products_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per country and year, with their market share."""
    return markets.top_products_by_market(build_star(spark, data_dir))


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lead times and overdue shipments by country and month."""
    return markets.shipping_performance(build_star(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute their cumulative revenue share."""
    return customers.customer_revenue_concentration(read_silver_sales(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer segment transitions between consecutive year ends."""
    return customers.segment_migration(read_silver_sales(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and spend for each monthly first-purchase cohort."""
    return customers.cohort_retention(read_silver_sales(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities by grouping CRM IDs that share customer numbers."""
    return customers.customer_identity_groups(
        get_bronze_reader(spark, data_dir)(CUSTOMERS)
    )


def margin_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly gross margin by product, using the cost effective on each order date."""
    read_silver = get_silver_reader(spark, data_dir)
    return products.margin_at_order_date(read_silver(SALES), read_silver(PRODUCTS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that are repeatedly ordered together, with their lift."""
    return products.products_bought_together(
        products.order_contents(read_silver_sales(spark, data_dir))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly customer and order counts, and trailing 12-month customer counts."""
    return estimates.approx_active_customers(read_silver_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value by year."""
    return estimates.approx_order_value_quantiles(read_silver_sales(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bronze column's cardinality to help distinguish keys, codes and measures."""
    read_bronze = get_bronze_reader(spark, data_dir)
    return union_all(
        labelled(profiling.column_cardinality(read_bronze(feed)), table_name=feed.table)
        for feed in FEEDS
    )
