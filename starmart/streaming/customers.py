"""Streaming jobs that maintain one row per customer. State for inactive customers never expires."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter

from starmart.functions.dates import month_diff
from starmart.plans import silver
from starmart.plans.bands import DEFAULT_SEGMENT_RULE, SegmentRule
from starmart.sources.feeds import CUSTOMERS
from starmart.storage.warehouse import Warehouse
from starmart.streaming.sink import upsert_batches

CUSTOMER_SEGMENTS = "live.customer_segments"


def track_latest_customers(
    raw_customers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert each customer's latest CRM record into silver, with a count of the records seen.

    Records may arrive out of order, so recency is based on ``cst_create_date``, not arrival time.
    A row already stored with a later date by a full or incremental load is left unchanged.
    """

    def drop_stale_records(batch_df: DataFrame) -> DataFrame:
        sort_key = struct("cst_create_date")
        existing_df = warehouse.read(CUSTOMERS.silver).select(
            "cst_id", sort_key.alias("stored")
        )
        is_stale = (sort_key < col("stored")).eqNullSafe(True)
        return (
            batch_df.join(existing_df, "cst_id", "left")
            .filter(~is_stale)
            .drop("stored")
        )

    latest_df = silver.deduplicate_customers(raw_customers, count_as="records_seen")
    customers_df = silver.with_load_time(silver.standardize_customers(latest_df))
    return upsert_batches(
        customers_df, warehouse, CUSTOMERS.silver, "cst_id", drop_stale_records
    )


def track_customer_segments(
    raw_sales: DataFrame, warehouse: Warehouse, rule: SegmentRule = DEFAULT_SEGMENT_RULE
) -> DataStreamWriter:
    """Update each customer's total spending, lifespan and segment as sales arrive."""
    segments_df = (
        silver.sales(raw_sales)
        .filter(col("sls_cust_id").isNotNull())
        .groupBy("sls_cust_id")
        .agg(
            count("*").alias("line_count"),
            F.sum("sls_sales").alias("total_spending"),
            F.min("sls_order_dt").alias("first_order"),
            F.max("sls_order_dt").alias("last_order"),
        )
        .withColumn("lifespan", month_diff("first_order", "last_order"))
        .withColumn(
            "customer_segment", rule.segment(col("lifespan"), col("total_spending"))
        )
    )
    return upsert_batches(segments_df, warehouse, CUSTOMER_SEGMENTS, "sls_cust_id")
