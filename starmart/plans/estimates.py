"""Approximate metrics over silver sales, where exact results would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    year,
)

from starmart.functions.dates import month_start
from starmart.functions.sketches import distinct_estimate, distinct_sketch

TRAILING_MONTHS = 12
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000


def approx_active_customers(sales: DataFrame) -> DataFrame:
    """Count lines per month and estimate distinct customers, orders and trailing 12-month customers.

    Sales are scanned once. Each month's HLL sketch is then merged into the 12 windows it falls in.
    """
    monthly_sketches = (
        sales.filter(col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("month"))
        .agg(
            count("*").alias("line_count"),
            distinct_sketch("sls_cust_id").alias("customers"),
            distinct_estimate(distinct_sketch("sls_ord_num")).alias("month_orders"),
        )
        .withColumn("month_customers", distinct_estimate("customers"))
        .withColumn("age", explode(sequence(lit(0), lit(TRAILING_MONTHS - 1))))
    )
    current_month_aggs = [
        F.max(when(col("age") == 0, col(name))).alias(name)
        for name in ("line_count", "month_customers", "month_orders")
    ]
    return (
        monthly_sketches.groupBy(add_months("month", "age").alias("order_month"))
        .agg(
            *current_month_aggs,
            distinct_estimate(hll_union_agg("customers")).alias("customers_12m"),
        )
        .filter(col("line_count").isNotNull())
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute yearly order counts, exact min and max order values, and approximate percentiles."""
    orders = (
        sales.filter(col("sls_ord_num").isNotNull())
        .groupBy("sls_ord_num")
        .agg(
            F.sum("sls_sales").alias("value"),
            year(F.min("sls_order_dt")).alias("order_year"),
        )
        .dropna()
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return orders.groupBy("order_year").agg(
        count("*").alias("total_orders"),
        F.min("value").alias("min_value"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        F.max("value").alias("max_value"),
    )
