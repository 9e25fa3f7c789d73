"""Exploratory queries on the star schema: date ranges, key metrics, breakdowns and rankings."""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit, when

from starmart.functions.arithmetic import int_mean
from starmart.functions.dates import year_diff
from starmart.operators.checks import value_counts
from starmart.operators.summaries import (
    sort_by_measure_desc,
    rank_top_n,
    union_all,
    top_n,
)
from starmart.plans.star import Star


class Measure(NamedTuple):
    """A table-level aggregate over ``fact``, ``products`` or ``customers``."""

    table: str
    aggregate: Callable[[str], Column]
    column: str


MEASURES = {
    "total_sales": Measure("fact", F.sum, "sales_amount"),
    "total_quantity": Measure("fact", F.sum, "quantity"),
    "average_price": Measure("fact", int_mean, "price"),
    "order_lines": Measure("fact", count, "order_number"),
    "total_orders": Measure("fact", count_distinct, "order_number"),
    "total_customers_order": Measure("fact", count_distinct, "customer_key"),
    "total_products": Measure("products", count, "product_name"),
    "product_names": Measure("products", count_distinct, "product_name"),
    "total_customers": Measure("customers", count, "customer_id"),
}

# Measures in the key metrics report, mapped to their display names.
KEY_METRICS = {
    "total_sales": "Total Sales",
    "total_quantity": "Total Quantity",
    "average_price": "Average Price",
    "total_orders": "Total No Orders",
    "total_products": "Total No Products",
    "total_customers": "Total No Customers",
    "total_customers_order": "Total No Customers With Orders",
}


def order_date_range(lines: DataFrame) -> DataFrame:
    """Return the first and last ``order_date`` and the number of year boundaries between them."""
    first_date = F.min("order_date")
    last_date = F.max("order_date")
    return lines.agg(
        first_date.alias("first_order_date"),
        last_date.alias("last_order_date"),
        year_diff(first_date, last_date).alias("order_range_years"),
    )


def customer_age_range(customers: DataFrame, as_of: date) -> DataFrame:
    """Return the min and max ``birthdate``, each with the age reached in the ``as_of`` year."""
    min_birthdate = F.min("birthdate")
    max_birthdate = F.max("birthdate")
    return customers.agg(
        min_birthdate.alias("oldest_customer"),
        year_diff(min_birthdate, lit(as_of)).alias("oldest_age"),
        max_birthdate.alias("youngest_customer"),
        year_diff(max_birthdate, lit(as_of)).alias("youngest_age"),
    )


def compute_measures(star: Star, *names: str) -> DataFrame:
    """Compute the requested ``MEASURES`` as a single row, with one column per measure."""
    value = col("measure_value")
    return _compute_measure_rows(star, names).agg(
        *(F.max(when(col("measure_name") == name, value)).alias(name) for name in names)
    )


def key_metrics(star: Star) -> DataFrame:
    """Return the seven key metrics as rows of ``measure_name`` and ``measure_value``."""
    return _compute_measure_rows(star, list(KEY_METRICS)).replace(
        KEY_METRICS, subset="measure_name"
    )


def order_and_product_counts(star: Star) -> DataFrame:
    """Profile table grain: count order lines vs. orders, and product rows vs. product names."""
    return compute_measures(
        star, "order_lines", "total_orders", "total_products", "product_names"
    )


def distinct_countries(star: Star) -> DataFrame:
    """Return the distinct customer countries."""
    return star.customers.select("country").distinct()


def customers_by_country(star: Star) -> DataFrame:
    """Count customers by country. Null means no location record; ``n/a`` means a blank country."""
    return _count_by(star.customers, "country", "total_customers")


def customers_by_gender(star: Star) -> DataFrame:
    """Count customers by gender, as reconciled between the CRM and the ERP."""
    return _count_by(star.customers, "gender", "total_customers")


def products_by_category(star: Star) -> DataFrame:
    """Count current products by category."""
    return _count_by(star.products, "category", "total_products")


def average_cost_by_category(star: Star) -> DataFrame:
    """Return the average cost of current products by category. A missing cost counts as 0."""
    costs = star.products.groupBy("category").agg(
        int_mean("cost").alias("average_cost")
    )
    return sort_by_measure_desc(costs, "average_cost")


def revenue_by_category(star: Star) -> DataFrame:
    """Return total revenue for each category with sales."""
    return sort_by_measure_desc(_revenue_by(star, "category"), "total_revenue")


def revenue_by_customer(star: Star) -> DataFrame:
    """Return the name and total revenue of each customer with orders."""
    revenue = _revenue_by(star, "customer_key", "first_name", "last_name")
    return sort_by_measure_desc(revenue, "total_revenue")


def items_sold_by_country(star: Star) -> DataFrame:
    """Return units sold, net of returns, by customer country."""
    units = star.totals("country", total_sold_items=(F.sum, "quantity"))
    return sort_by_measure_desc(units, "total_sold_items")


def top_products(star: Star, n: int = 5) -> DataFrame:
    """Rank the top ``n`` product names by revenue. All sizes of a product share one name."""
    sort_order = [desc("total_revenue"), "product_name"]
    ranked = rank_top_n(
        _revenue_by(star, "product_name"), sort_order, n, "rank_products"
    )
    return ranked.orderBy("rank_products")


def bottom_products(star: Star, n: int = 5) -> DataFrame:
    """Return the bottom ``n`` product names by revenue, excluding those with no sales."""
    return top_n(
        _revenue_by(star, "product_name"), ["total_revenue", "product_name"], n
    )


def _count_by(df: DataFrame, attribute: str, count_column: str) -> DataFrame:
    return sort_by_measure_desc(
        value_counts(df, attribute, name=count_column), count_column
    )


def _revenue_by(star: Star, *attributes: str) -> DataFrame:
    return star.totals(*attributes, total_revenue=(F.sum, "sales_amount"))


def _compute_measure_rows(star: Star, names: Sequence[str]) -> DataFrame:
    """Return one row per measure, scanning each required table once."""

    def aggregate_table(table: str) -> DataFrame:
        measures = {
            name: MEASURES[name] for name in names if MEASURES[name].table == table
        }
        columns = sorted({measure.column for measure in measures.values()})
        df = star.lines(*columns) if table == "fact" else getattr(star, table)
        aggregated = df.agg(
            *(m.aggregate(m.column).alias(name) for name, m in measures.items())
        )
        return aggregated.unpivot([], list(measures), "measure_name", "measure_value")

    return union_all(
        map(aggregate_table, dict.fromkeys(MEASURES[name].table for name in names))
    )
