"""Queries that apply each cleansing or modelling rule in isolation to show its effect on a feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.operators import cleansing, versions
from starmart.operators.joins import enrich
from starmart.operators.numbering import add_row_numbers
from starmart.plans import silver
from starmart.queries.inputs import EXTRACT_DATE, get_bronze_reader, get_silver_reader
from starmart.sources.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze customers, keeping the latest record for each."""
    return silver.deduplicate_customers(get_bronze_reader(spark, data_dir)(CUSTOMERS))


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the name columns of customer records."""
    return cleansing.trim_text(
        get_bronze_reader(spark, data_dir)(CUSTOMERS), silver.NAME_COLUMNS
    )


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product version's product line code to its name."""
    products = get_bronze_reader(spark, data_dir)(PRODUCTS)
    return cleansing.decode_codes(products, "prd_line", silver.PRODUCT_LINES)


def split_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the composite product key into product number and category ID."""
    products = get_bronze_reader(spark, data_dir)(PRODUCTS)
    return cleansing.split_composite_key(products, "prd_key", silver.PRODUCT_KEY_PARTS)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null product costs with 0."""
    return cleansing.fill_defaults(
        get_bronze_reader(spark, data_dir)(PRODUCTS), silver.PRODUCT_DEFAULTS
    )


def validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each product version's end date to the day before the next version starts."""
    return silver.with_derived_end_dates(get_bronze_reader(spark, data_dir)(PRODUCTS))


def current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current (open-ended) silver product versions."""
    return versions.filter_current_versions(
        get_silver_reader(spark, data_dir)(PRODUCTS), "prd_end_dt"
    )


def parse_int_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ``yyyymmdd`` integer columns of sales lines as dates."""
    return cleansing.parse_int_dates(
        get_bronze_reader(spark, data_dir)(SALES), silver.SALES_DATE_COLUMNS
    )


def repair_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales lines alongside their repaired amounts."""
    sales_lines = silver.sales_with_raw(get_bronze_reader(spark, data_dir)(SALES))
    return sales_lines.select("raw.*", col("sls_sales").alias("repaired_amount"))


def repair_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sales lines alongside their repaired prices."""
    sales_lines = silver.sales_with_raw(get_bronze_reader(spark, data_dir)(SALES))
    return sales_lines.select("raw.*", col("sls_price").alias("repaired_price"))


def strip_key_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the prefix from customer IDs in the demographics feed."""
    demographics = get_bronze_reader(spark, data_dir)(DEMOGRAPHICS)
    return cleansing.strip_key_prefix(demographics, "cid", silver.ERP_ID_PREFIX)


def null_out_of_range(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_DATE
) -> DataFrame:
    """Set out-of-range birthdates in the demographics feed to null."""
    demographics = get_bronze_reader(spark, data_dir)(DEMOGRAPHICS)
    return cleansing.null_out_of_range(
        demographics, "bdate", silver.EARLIEST_BIRTHDATE, as_of
    )


def strip_key_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hyphens from customer IDs in the locations feed."""
    locations = get_bronze_reader(spark, data_dir)(LOCATIONS)
    return cleansing.strip_key_separators(locations, "cid", silver.ERP_ID_SEPARATOR)


def standardize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize country names in the locations feed."""
    locations = get_bronze_reader(spark, data_dir)(LOCATIONS)
    return cleansing.standardize_names(locations, "cntry", silver.COUNTRY_ALIASES)


def prefer_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's CRM, ERP and resolved gender, with the CRM taking precedence."""
    read_silver = get_silver_reader(spark, data_dir)
    crm_df = read_silver(CUSTOMERS).select("cst_id", "cst_key", "cst_gndr")
    erp_df = read_silver(DEMOGRAPHICS).select(col("cid").alias("cst_key"), "gen")
    joined_df = enrich(crm_df, erp_df, "cst_key").withColumn("gender", col("cst_gndr"))
    return cleansing.prefer_source(joined_df, "gender", "gen")


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to silver customers, ordered by customer ID."""
    return add_row_numbers(
        get_silver_reader(spark, data_dir)(CUSTOMERS), ["cst_id"], "customer_key"
    )
