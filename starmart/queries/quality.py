"""Data quality queries: the silver and gold suites, individual checks and reconciliations."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.jobs import suites
from starmart.jobs.gold import STAR_OBJECTS
from starmart.operators import checks
from starmart.operators.summaries import labelled, union_all
from starmart.plans import quality, reconciliation
from starmart.plans.silver import LayerReader
from starmart.plans.star import StoredStar
from starmart.queries import inputs
from starmart.queries.inputs import (
    EXTRACT_DATE,
    get_bronze_reader,
    read_silver_sales,
    get_silver_reader,
    build_star,
)
from starmart.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starmart.storage.scratch import materialize


def silver_quality_suite(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Load silver, run its sixteen checks and store the results; return one row per check."""
    return suites.check_silver(
        inputs.create_silver_warehouse(spark, data_dir, as_of=as_of), as_of
    )


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema, run its six checks and store the results; return a row per check."""
    warehouse = inputs.create_gold_warehouse(spark, data_dir, STAR_OBJECTS)
    return suites.check_gold(warehouse, read_silver_sales(spark, data_dir))


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer and product IDs, before and after cleansing."""

    def find_violations(read_layer: LayerReader) -> DataFrame:
        return union_all(
            labelled(
                quality.primary_key(read_layer, check_name).toDF(
                    "key_value", "row_count"
                ),
                table_name=feed.table,
            )
            for check_name, (feed, _) in quality.PRIMARY_KEYS.items()
        )

    return _check_bronze_and_silver(spark, data_dir, find_violations)


def dq_untrimmed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untrimmed customer numbers, product names and category values in silver."""
    read_silver = get_silver_reader(spark, data_dir)
    values = union_all(
        read_silver(feed)
        .unpivot([], columns, "column_name", "found_value")
        .transform(labelled, table_name=feed.table)
        for feed, columns in quality.WHITESPACE_CHECK_COLUMNS.values()
    )
    return checks.value_counts(
        values.filter(checks.is_padded("found_value")), *values.columns
    )


def dq_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the five coded columns, before and after standardization."""

    def unpivot_coded_columns(read_layer: LayerReader) -> DataFrame:
        return union_all(
            read_layer(feed).unpivot([], column, "column_name", "found_value")
            for feed, column in quality.DOMAINS.values()
        )

    values = _check_bronze_and_silver(spark, data_dir, unpivot_coded_columns)
    return checks.value_counts(values, *values.columns).orderBy(*values.columns)


def dq_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product versions with a negative or null cost, before and after cleansing."""
    return _check_bronze_and_silver(
        spark, data_dir, lambda read_layer: quality.product_cost(read_layer(PRODUCTS))
    )


def dq_product_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions whose end date precedes their start date."""
    return quality.product_date_order(get_silver_reader(spark, data_dir)(PRODUCTS))


def dq_raw_due_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze sales lines whose due date is not a plausible ``yyyymmdd`` value."""
    return quality.raw_due_date(get_bronze_reader(spark, data_dir)(SALES))


def dq_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver sales lines whose order date is after their shipping or due date."""
    return quality.sales_date_order(read_silver_sales(spark, data_dir))


def dq_sales_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of amount, quantity and price that remain invalid after repair."""
    return quality.sales_arithmetic(read_silver_sales(spark, data_dir))


def dq_birthdate_range(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Find out-of-range birthdates, before and after cleansing."""

    def find_violations(read_layer: LayerReader) -> DataFrame:
        return quality.birthdate_range(read_layer(DEMOGRAPHICS), as_of)

    return _check_bronze_and_silver(spark, data_dir, find_violations, as_of=as_of)


def dq_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys, and duplicate natural keys that fan out sales joins."""
    star = build_star(spark, data_dir)
    return union_all(
        labelled(
            quality.dimension_key(star, check_name).select(
                col(column).cast("string").alias("key_value"), "duplicate_count"
            ),
            object_name=dimension,
            column_name=column,
        )
        for check_name, (dimension, column) in quality.DIMENSION_KEYS.items()
    )


def dq_fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows missing a customer or product, with any available dimension attributes."""
    star = build_star(spark, data_dir)
    fact = materialize(star.fact_sales)
    return quality.fact_orphans(StoredStar(star.dim_customers, star.dim_products, fact))


def dq_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate customer IDs, before and after cleansing."""
    return _check_bronze_and_silver(spark, data_dir, quality.primary_key, "customer_id")


def dq_product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate product version IDs, before and after cleansing."""
    return _check_bronze_and_silver(spark, data_dir, quality.primary_key, "product_id")


def dq_customer_key_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver customers with untrimmed customer numbers, which fail to join to ERP data."""
    return quality.padded_text(
        get_silver_reader(spark, data_dir), "customer_key_spaces"
    )


def dq_product_name_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver product versions whose name has leading or trailing spaces."""
    return quality.padded_text(
        get_silver_reader(spark, data_dir), "product_name_spaces"
    )


def dq_marital_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List marital status values, before and after decoding."""
    return _check_bronze_and_silver(spark, data_dir, quality.domain, "marital_domain")


def dq_product_line_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product line values, before and after decoding."""
    return _check_bronze_and_silver(
        spark, data_dir, quality.domain, "product_line_domain"
    )


def dq_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ERP gender values, before and after decoding."""
    return _check_bronze_and_silver(spark, data_dir, quality.domain, "gender_domain")


def dq_country_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List country values in sorted order, before and after standardization."""
    countries = _check_bronze_and_silver(
        spark, data_dir, quality.domain, "country_domain"
    )
    return countries.orderBy("layer", "cntry")


def dq_dim_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the customer dimension; the result should be empty."""
    return quality.dimension_key(build_star(spark, data_dir), "customer_key_unique")


def dq_dim_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate surrogate keys in the product dimension; the result should be empty."""
    return quality.dimension_key(build_star(spark, data_dir), "product_key_unique")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales line counts and revenue across bronze, silver and gold."""
    raw_sales = get_bronze_reader(spark, data_dir)(SALES)
    return reconciliation.layer_reconciliation(raw_sales, build_star(spark, data_dir))


def sales_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sales value that was replaced or discarded during cleansing."""
    return reconciliation.sales_repair_audit(get_bronze_reader(spark, data_dir)(SALES))


def source_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer mismatches between the CRM and the two ERP feeds."""
    source_dfs = map(
        get_silver_reader(spark, data_dir), (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    )
    return reconciliation.source_match_report(*source_dfs)


def _check_bronze_and_silver(
    spark: SparkSession,
    data_dir: str,
    check: Callable[..., DataFrame],
    *arguments: str,
    as_of: date = EXTRACT_DATE,
) -> DataFrame:
    readers = {
        "bronze": get_bronze_reader(spark, data_dir),
        "silver": get_silver_reader(spark, data_dir, as_of),
    }
    return union_all(
        labelled(check(read_layer, *arguments), layer=name)
        for name, read_layer in readers.items()
    )
