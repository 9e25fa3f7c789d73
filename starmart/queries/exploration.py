"""Exploratory queries on an extract's star schema: date ranges, KPIs, aggregates and rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.plans import exploration
from starmart.plans.gold import build_sales_lines
from starmart.queries.inputs import (
    EXTRACT_DATE,
    read_silver_sales,
    get_silver_reader,
    build_star,
)
from starmart.sources.feeds import CUSTOMERS, DEMOGRAPHICS


def order_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last order dates and the number of years between them."""
    return exploration.order_date_range(
        build_sales_lines(read_silver_sales(spark, data_dir))
    )


def customer_age_range(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Return the birthdates and ages of the oldest and youngest customers."""
    read_silver = get_silver_reader(spark, data_dir, as_of)
    customer_numbers = (
        read_silver(CUSTOMERS).select(col("cst_key").alias("cid")).distinct()
    )
    birthdates = (
        read_silver(DEMOGRAPHICS)
        .select("cid", col("bdate").alias("birthdate"))
        .distinct()
    )
    return exploration.customer_age_range(
        birthdates.join(customer_numbers, "cid", "left_semi"), as_of
    )


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven key business metrics."""
    return exploration.key_metrics(build_star(spark, data_dir))


def order_and_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines, distinct orders, product rows and distinct product names."""
    return exploration.order_and_product_counts(build_star(spark, data_dir))


def total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sales amount."""
    return exploration.compute_measures(build_star(spark, data_dir), "total_sales")


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity sold, net of returns."""
    return exploration.compute_measures(build_star(spark, data_dir), "total_quantity")


def average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average price across sales lines, truncating the result."""
    return exploration.compute_measures(build_star(spark, data_dir), "average_price")


def order_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines with a non-null order number."""
    return exploration.compute_measures(
        build_star(spark, data_dir), "order_lines"
    ).toDF("total_orders")


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return exploration.compute_measures(build_star(spark, data_dir), "total_orders")


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current products with a non-null name."""
    return exploration.compute_measures(build_star(spark, data_dir), "total_products")


def product_name_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct names among current products."""
    return exploration.compute_measures(
        build_star(spark, data_dir), "product_names"
    ).toDF("total_products")


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the customer dimension."""
    return exploration.compute_measures(build_star(spark, data_dir), "total_customers")


def ordering_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with at least one order."""
    return exploration.compute_measures(
        build_star(spark, data_dir), "total_customers_order"
    )


def distinct_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer countries."""
    return exploration.distinct_countries(build_star(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts by country, highest first."""
    return exploration.customers_by_country(build_star(spark, data_dir))


def customers_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts by gender, highest first."""
    return exploration.customers_by_gender(build_star(spark, data_dir))


def products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of current products by category, highest first."""
    return exploration.products_by_category(build_star(spark, data_dir))


def average_cost_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average product cost by category, highest first."""
    return exploration.average_cost_by_category(build_star(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by category, highest first."""
    return exploration.revenue_by_category(build_star(spark, data_dir))


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by purchasing customer, highest first."""
    return exploration.revenue_by_customer(build_star(spark, data_dir))


def items_sold_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity sold by country, highest first."""
    return exploration.items_sold_by_country(build_star(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` product names by revenue, with their ranks."""
    return exploration.top_products(build_star(spark, data_dir), n)


def bottom_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, excluding unsold products."""
    return exploration.bottom_products(build_star(spark, data_dir), n)
