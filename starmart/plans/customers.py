"""Customer identity and lifecycle analytics. These read silver tables, so they use CRM IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lit,
    struct,
    trim,
    upper,
    year,
)

from starmart.functions.arithmetic import sum_or_zero
from starmart.functions.dates import month_start, month_diff
from starmart.operators.components import connected_components
from starmart.operators.joins import enrich
from starmart.operators.numbering import add_row_numbers
from starmart.plans.bands import DEFAULT_SEGMENT_RULE, SEGMENTS, SegmentRule
from starmart.storage.scratch import materialize

NO_SEGMENT = "None"


def purchase_history(sales: DataFrame, as_of: Column, *extra_aggs: Column) -> DataFrame:
    """Aggregate dated sales per customer: recency in days, order count, spend and ``extra_aggs``."""
    return (
        _filter_attributed_sales(sales)
        .groupBy("sls_cust_id")
        .agg(
            datediff(as_of, F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("total_orders"),
            sum_or_zero("sls_sales").alias("total_sales"),
            *extra_aggs,
        )
    )


def customer_revenue_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers with positive revenue and compute their cumulative share of that revenue."""
    revenue = (
        sales.filter(col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(F.sum("sls_sales").alias("total_revenue"))
        .filter(col("total_revenue") > 0)
    )
    ranked = add_row_numbers(
        revenue,
        [desc("total_revenue"), "sls_cust_id"],
        "revenue_rank",
        running_totals={"running_revenue": "total_revenue"},
    )
    grand_total = ranked.agg(F.sum("total_revenue")).scalar()
    return ranked.select(
        *revenue.columns,
        "revenue_rank",
        "running_revenue",
        (col("running_revenue") / grand_total).alias("running_share"),
    )


def segment_migration(
    sales: DataFrame, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataFrame:
    """Count customers per segment transition between consecutive year ends.

    A segment can only change in a year with orders, so only those years are computed per customer.
    Counts of unchanged customers, active or not, are derived from the cumulative net transitions.
    """
    customer_window = Window.partitionBy("sls_cust_id").orderBy("report_year")
    lifespan = month_diff(F.min("first_order").over(customer_window), "last_order")
    yearly_segments = (
        _filter_attributed_sales(sales)
        .groupBy("sls_cust_id", year("sls_order_dt").alias("report_year"))
        .agg(
            F.sum("sls_sales").alias("spend"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )
        .withColumn(
            "after", rule.segment(lifespan, F.sum("spend").over(customer_window))
        )
        .withColumn("before", lag("after", default=NO_SEGMENT).over(customer_window))
    )

    transitions = [
        (before, after) for before in (NO_SEGMENT, *SEGMENTS) for after in SEGMENTS
    ]
    change_cols = {
        pair: "_to_".join(pair) for pair in transitions if pair[0] != pair[1]
    }
    yearly_counts = yearly_segments.groupBy("report_year").agg(
        *(
            count_if((col("before") == before) & (col("after") == after)).alias(name)
            for (before, after), name in change_cols.items()
        )
    )

    def count_transitions(before: str, after: str) -> Column:
        if before != after:
            return col(change_cols[before, after])
        inflow = sum(
            col(name) for pair, name in change_cols.items() if pair[1] == after
        )
        outflow = sum(
            col(name) for pair, name in change_cols.items() if pair[0] == after
        )
        return F.sum(inflow - outflow).over(Window.orderBy("report_year")) - inflow

    count_structs = [
        struct(*map(lit, pair), count_transitions(*pair).alias("n"))
        for pair in transitions
    ]
    return (
        yearly_counts.withColumn("moves", array(*count_structs))
        .select("report_year", inline("moves"))
        .toDF("report_year", "from_segment", "to_segment", "total_customers")
        .filter(col("total_customers") > 0)
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-order month cohort."""
    active_months = (
        _filter_attributed_sales(sales)
        .groupBy("sls_cust_id", month_start("sls_order_dt").alias("order_month"))
        .agg(F.sum("sls_sales").alias("spend"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("sls_cust_id"))
        )
    )
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn(
            "months_since", month_diff("cohort_month", "order_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_customers"), F.sum("spend").alias("total_sales"))
        .select(
            "cohort_month",
            "months_since",
            "active_customers",
            cohort_size.alias("cohort_size"),
            (col("active_customers") / cohort_size).alias("retention"),
            "total_sales",
        )
    )


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group CRM IDs linked by a shared customer number, directly or transitively.

    This reads bronze because the links come from older records that silver drops. The group ID is
    the smallest member ID. Each ID is linked only to the smallest ID with the same customer number,
    so a widely shared number produces no more edges than it has rows.
    """
    valid_customers = raw_customers.filter(col("cst_id").isNotNull())
    customer_numbers = valid_customers.select(
        "cst_id", upper(trim("cst_key")).alias("number")
    )
    shared_numbers = materialize(
        customer_numbers.filter(col("number") != "")
        .groupBy("number")
        .agg(F.min("cst_id").alias("first_id"), F.max("cst_id").alias("last_id"))
        .filter(col("first_id") != col("last_id"))
    )
    edges = (
        enrich(customer_numbers, shared_numbers, "number")
        .select("cst_id", "first_id")
        .dropna()
    )

    members = connected_components(edges).toDF("cst_id", "group_id")
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    linked_customers = enrich(members, group_sizes, "group_id").unionByName(
        group_sizes.withColumn("cst_id", col("group_id"))
    )
    return (
        valid_customers.select("cst_id")
        .distinct()
        .join(linked_customers, "cst_id", "left")
        .select(
            "cst_id",
            coalesce("group_id", "cst_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _filter_attributed_sales(sales: DataFrame) -> DataFrame:
    """Return the sales lines with a non-null customer ID and order date."""
    return sales.filter(
        col("sls_cust_id").isNotNull() & col("sls_order_dt").isNotNull()
    )
