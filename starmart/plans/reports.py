"""Customer and product reports.

Both exclude sales with no order date and group unmatched sales into a single row with a null key.
The fact table is aggregated before the dimension join, so it has one row per join key.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from starmart.functions.arithmetic import int_div, mean_of_ratio_sums, ratio_sums
from starmart.functions.dates import month_diff, year_diff
from starmart.operators.distinct import distinct_subtotals
from starmart.operators.sizes import prevent_broadcast
from starmart.plans.bands import (
    AGE_GROUPS,
    DEFAULT_SEGMENT_RULE,
    REVENUE_BANDS,
    SegmentRule,
)
from starmart.plans.star import Star

REPORTED_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "sales_amount",
    "quantity",
)


def report_customers(
    star: Star, as_of: date, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Report age group, segment, recency, totals and average spend per customer with orders."""
    activity = _aggregate_activity(
        star, "customer_key", as_of, {"total_products": "product_key"}
    )
    total_sales = col("total_sales")
    return (
        activity.join(prevent_broadcast(star.dim_customers), "customer_key", "left")
        .withColumn("age", year_diff("birthdate", lit(as_of)))
        .select(
            "customer_key",
            "customer_number",
            concat_ws("", "first_name", lit(" "), "last_name").alias("customer_name"),
            "age",
            AGE_GROUPS.label("age").alias("age_group"),
            rule.segment(col("lifespan"), total_sales).alias("customer_segment"),
            col("last_date").alias("last_order_date"),
            "recency",
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_products",
            "lifespan",
            _sales_per("total_orders", if_zero=0).alias("avg_order_value"),
            _sales_per("lifespan", if_zero=total_sales).alias("avg_monthly_spend"),
        )
    )


def report_products(star: Star, as_of: date) -> DataFrame:
    """Report revenue band, recency, totals and average revenue per product with sales.

    When all sales fall in one month, average monthly revenue is 0. This differs from the customer
    report, where average monthly spend falls back to total spend.
    """
    price_sums = ratio_sums(col("sales_amount"), col("quantity"))
    price_aggs = dict(
        zip(("price_wholes", "price_fractions", "priced_rows"), price_sums, strict=True)
    )
    activity = _aggregate_activity(
        star, "product_key", as_of, {"total_customers": "customer_key"}, **price_aggs
    )
    return activity.join(
        prevent_broadcast(star.dim_products), "product_key", "left"
    ).select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "total_orders",
        "total_sales",
        REVENUE_BANDS.label("total_sales").alias("products_revenue"),
        "total_quantity",
        "total_customers",
        col("last_date").alias("last_sale_date"),
        "lifespan",
        "recency",
        mean_of_ratio_sums(*map(col, price_aggs), places=1).alias("avg_selling_price"),
        _sales_per("total_orders", if_zero=0).alias("avg_order_revenue"),
        _sales_per("lifespan", if_zero=0).alias("avg_monthly_revenue"),
    )


def _aggregate_activity(
    star: Star,
    key: str,
    as_of: date,
    extra_distinct_counts: dict[str, str],
    **extra_sums: Column
) -> DataFrame:
    """Aggregate the metrics shared by both reports. Lifespan and recency count month boundaries.

    ``extra_distinct_counts`` maps each additional distinct count's alias to its source column.
    """
    distinct_counts = {"total_orders": "order_number", **extra_distinct_counts}
    sums = {
        "total_sales": F.sum("sales_amount"),
        "total_quantity": F.sum("quantity"),
        **extra_sums,
    }
    subtotals = distinct_subtotals(
        star.stored_lines(*REPORTED_COLUMNS).filter(col("order_date").isNotNull()),
        key,
        distinct_counts,
        F.min("order_date").alias("earliest"),
        F.max("order_date").alias("latest"),
        *(total.alias(name) for name, total in sums.items()),
    )
    first_date = F.min("earliest")
    last_date = F.max("latest")
    return subtotals.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in (*distinct_counts, *sums)),
        last_date.alias("last_date"),
        month_diff(first_date, last_date).alias("lifespan"),
        month_diff(last_date, lit(as_of)).alias("recency"),
    )


def _sales_per(divisor: str, if_zero: Column | int) -> Column:
    return when(col(divisor) == 0, if_zero).otherwise(
        int_div(col("total_sales"), col(divisor))
    )
