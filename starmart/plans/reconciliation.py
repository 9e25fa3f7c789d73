"""Reconciliation reports across source systems and warehouse layers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    trim,
    when,
)

from starmart.functions.arithmetic import sum_or_zero
from starmart.functions.dates import month_start
from starmart.functions.text import ascii_upper, hyphens_to_underscores
from starmart.operators.summaries import labelled, union_all
from starmart.operators.versions import filter_current_versions
from starmart.plans import silver
from starmart.plans.star import Star
from starmart.sources.feeds import CUSTOMERS, PRODUCTS, SALES


def layer_reconciliation(raw_sales: DataFrame, star: Star) -> DataFrame:
    """Reconcile monthly line counts and revenue across bronze, silver and gold.

    Shows the effect of repairs, duplicate keys and unmatched keys. Lines with no order date are
    grouped under a null month.
    """
    is_repaired = ~col("sls_sales").eqNullSafe(col("raw.sls_sales"))
    bronze_silver_totals = (
        silver.sales_with_raw(raw_sales)
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            count("*").alias("bronze_lines"),
            sum_or_zero("raw.sls_sales").alias("bronze_amount"),
            count_if(is_repaired).alias("repaired_lines"),
            sum_or_zero("sls_sales").alias("silver_amount"),
        )
    )
    is_unmatched = col("customer_key").isNull() | col("product_key").isNull()
    fact = star.lines("product_key", "customer_key", "order_date", "sales_amount")
    gold_totals = fact.groupBy(month_start("order_date").alias("gold_month")).agg(
        count("*").alias("gold_rows"),
        F.sum("sales_amount").alias("gold_amount"),
        F.sum(when(is_unmatched, col("sales_amount"))).alias("unmatched_amount"),
    )
    return (
        bronze_silver_totals.join(
            gold_totals, col("order_month").eqNullSafe(col("gold_month")), "full"
        )
        .withColumn("order_month", coalesce("order_month", "gold_month"))
        .drop("gold_month")
        .fillna(0)
    )


def sales_repair_audit(raw_sales: DataFrame) -> DataFrame:
    """List every sales value that cleansing replaced or nulled, so it can be fixed upstream."""

    def build_audit_entry(
        column: str, is_changed: Column, clean_value: Column
    ) -> Column:
        entry = struct(
            lit(column).alias("column_name"),
            col(f"raw.{column}").cast("bigint").alias("raw_value"),
            clean_value.cast("bigint").alias("clean_value"),
        )
        return when(is_changed, entry)

    replaced_values = [
        build_audit_entry(name, ~col(name).eqNullSafe(col(f"raw.{name}")), col(name))
        for name in ("sls_sales", "sls_price")
    ]
    nulled_dates = [
        build_audit_entry(
            name, col(f"raw.{name}").isNotNull() & col(name).isNull(), lit(None)
        )
        for name in silver.SALES_DATE_COLUMNS
    ]
    audit_entries = inline(array(*replaced_values, *nulled_dates))
    return (
        silver.sales_with_raw(raw_sales)
        .select("sls_ord_num", "sls_prd_key", "sls_cust_id", audit_entries)
        .filter(col("column_name").isNotNull())
    )


def source_match_report(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Report customer numbers missing or duplicated in a silver source, or with gender conflicts."""
    sources = {
        "crm_rows": customers.select("cst_key", "cst_gndr"),
        "demographic_rows": demographics.select("cid", "gen"),
        "location_rows": locations.select("cid", lit(None).cast("string")),
    }
    source_records = union_all(
        df.toDF("customer_number", "gender").withColumn("source", lit(source))
        for source, df in sources.items()
    )
    has_female, has_male = (
        bool_or(col("gender").eqNullSafe(g)) for g in ("Female", "Male")
    )
    has_one_row_per_source = (least(*sources) == 1) & (greatest(*sources) == 1)
    return (
        source_records.filter(col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            *(count_if(col("source") == source).alias(source) for source in sources),
            (has_female & has_male).alias("gender_conflict"),
        )
        .filter(~has_one_row_per_source | col("gender_conflict"))
    )


def classify_unmatched_keys(
    current_layer: silver.LayerReader, later_layer: silver.LayerReader
) -> DataFrame:
    """Classify sales keys that match no customer or current product, with line counts and revenue.

    ``cause`` is ``missing`` for a null key, ``late`` if the key matches in ``later_layer`` (silver
    after subsequent deliveries), ``spelling`` if a product number differs only in case or padding
    (the match is returned as a suggestion), and ``unknown`` otherwise. Sales are aggregated by key
    before joining to avoid fan-out.
    """

    def get_customer_ids(layer: silver.LayerReader) -> DataFrame:
        return layer(CUSTOMERS).select(col("cst_id").alias("key"))

    def get_product_numbers(layer: silver.LayerReader) -> DataFrame:
        current_products = filter_current_versions(layer(PRODUCTS), "prd_end_dt")
        return current_products.select(col("prd_key").alias("key")).distinct()

    def find_unmatched_keys(
        column: str,
        join_key: Column,
        get_dimension_keys: Callable[[silver.LayerReader], DataFrame],
    ) -> DataFrame:
        return (
            current_layer(SALES)
            .groupBy(column)
            .agg(
                count("*").alias("line_count"),
                sum_or_zero("sls_sales").alias("sales_total"),
            )
            .withColumns({"key": join_key, "source_key": col(column).cast("string")})
            .join(get_dimension_keys(current_layer), "key", "left_anti")
            .join(
                get_dimension_keys(later_layer).withColumn("is_late", lit(True)),
                "key",
                "left",
            )
        )

    normalized_key = ascii_upper(trim("key")).alias("loose_key")
    suggestions = (
        get_product_numbers(current_layer)
        .groupBy(normalized_key)
        .agg(F.min("key").alias("suggested"))
    )
    products = find_unmatched_keys(
        "sls_prd_key", hyphens_to_underscores("sls_prd_key"), get_product_numbers
    )
    customers = find_unmatched_keys("sls_cust_id", col("sls_cust_id"), get_customer_ids)
    unmatched_by_dimension = {
        "customer": customers.withColumn("suggested", lit(None).cast("string")),
        "product": products.select("*", normalized_key).join(
            suggestions, "loose_key", "left"
        ),
    }
    cause = (
        when(col("source_key").isNull(), "missing")
        .when(col("is_late"), "late")
        .when(col("suggested").isNotNull(), "spelling")
        .otherwise("unknown")
    )
    suggested_number = when(cause == "spelling", col("suggested")).alias(
        "suggested_number"
    )
    columns = [
        "source_key",
        cause.alias("cause"),
        suggested_number,
        "line_count",
        "sales_total",
    ]
    return union_all(
        labelled(df.select(columns), dimension=d)
        for d, df in unmatched_by_dimension.items()
    )
