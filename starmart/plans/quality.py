"""Warehouse data quality checks. Each returns its violations, so an empty result means a pass."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif

from starmart.operators import checks
from starmart.operators.joins import find_orphans
from starmart.plans.silver import SALES_DATE_COLUMNS, SALES_MEASURE_COLUMNS, LayerReader
from starmart.plans.star import Star
from starmart.sources import feeds

Check = Callable[[], DataFrame]

# Valid date bounds. The minimum birthdate is one year earlier than the one used in cleansing.
DUE_DATE_RANGE = (date(1900, 1, 1), date(2050, 1, 1))
MIN_BIRTHDATE = date(1924, 1, 1)

# Feeds and columns to validate, keyed by check name.
PRIMARY_KEYS = {
    "customer_id": (feeds.CUSTOMERS, "cst_id"),
    "product_id": (feeds.PRODUCTS, "prd_id"),
}
WHITESPACE_CHECK_COLUMNS = {
    "customer_key_spaces": (feeds.CUSTOMERS, ["cst_key"]),
    "product_name_spaces": (feeds.PRODUCTS, ["prd_nm"]),
    "category_spaces": (feeds.CATEGORIES, ["cat", "subcat", "maintenance"]),
}
DOMAINS = {
    "marital_domain": (feeds.CUSTOMERS, "cst_marital_status"),
    "product_line_domain": (feeds.PRODUCTS, "prd_line"),
    "gender_domain": (feeds.DEMOGRAPHICS, "gen"),
    "country_domain": (feeds.LOCATIONS, "cntry"),
    "maintenance_domain": (feeds.CATEGORIES, "maintenance"),
}
# Surrogate keys are unique by construction; duplicate natural keys are what fan out sales rows.
DIMENSION_KEYS = {
    "customer_key_unique": ("dim_customers", "customer_key"),
    "customer_id_unique": ("dim_customers", "customer_id"),
    "product_key_unique": ("dim_products", "product_key"),
    "product_number_unique": ("dim_products", "product_number"),
}


def has_invalid_due_date(column: str = "sls_due_dt") -> Column:
    """Flag raw integer due dates that are malformed or out of range."""
    return checks.is_implausible_int_date(column, *DUE_DATE_RANGE)


def has_invalid_date_order() -> Column:
    """Flag cleansed lines whose order date is after the shipping or due date."""
    return checks.is_out_of_order(*SALES_DATE_COLUMNS)


def has_invalid_sales_measures() -> Column:
    """Flag cleansed lines whose measures are still null, non-positive or inconsistent."""
    return checks.is_invalid_amount(*SALES_MEASURE_COLUMNS)


def primary_key(layer: LayerReader, check: str) -> DataFrame:
    """Return null or duplicate IDs with their ``row_count``, for a ``PRIMARY_KEYS`` check."""
    feed, column = PRIMARY_KEYS[check]
    return checks.find_primary_key_violations(layer(feed), column)


def padded_text(layer: LayerReader, check: str) -> DataFrame:
    """Return rows with leading or trailing spaces, for a ``WHITESPACE_CHECK_COLUMNS`` check."""
    feed, columns = WHITESPACE_CHECK_COLUMNS[check]
    return layer(feed).filter(checks.is_padded(*columns))


def domain(layer: LayerReader, check: str) -> DataFrame:
    """Return each distinct value and its ``row_count``, for a categorical column in ``DOMAINS``."""
    feed, column = DOMAINS[check]
    return checks.value_counts(layer(feed), column)


def product_cost(products: DataFrame) -> DataFrame:
    """Return product versions with a negative or null cost."""
    return products.filter(checks.is_negative_or_missing("prd_cost")).select(
        "prd_id", "prd_cost"
    )


def product_date_order(products: DataFrame) -> DataFrame:
    """Return cleansed versions that end before they start because the next starts the same day."""
    return products.filter(checks.is_out_of_order("prd_start_dt", "prd_end_dt"))


def raw_due_date(raw_sales: DataFrame) -> DataFrame:
    """Return bronze lines with an invalid due date. The sentinel 0 (unknown) is shown as null."""
    due_date = nullif("sls_due_dt", lit(0)).alias("sls_due_dt")
    return raw_sales.filter(has_invalid_due_date()).select(
        "sls_ord_num", "sls_prd_key", due_date
    )


def sales_date_order(sales: DataFrame) -> DataFrame:
    """Return cleansed lines whose order date is after the shipping or due date."""
    return sales.filter(has_invalid_date_order())


def sales_arithmetic(sales: DataFrame) -> DataFrame:
    """Count lines by each combination of amount, quantity and price still invalid after repair."""
    violations = sales.filter(has_invalid_sales_measures())
    return checks.value_counts(
        violations, *SALES_MEASURE_COLUMNS, name="line_count"
    ).orderBy(*SALES_MEASURE_COLUMNS)


def birthdate_range(demographics: DataFrame, as_of: date) -> DataFrame:
    """Return birthdates before ``MIN_BIRTHDATE`` or after ``as_of``, with their row counts."""
    violations = demographics.filter(
        checks.is_out_of_range("bdate", MIN_BIRTHDATE, as_of)
    )
    return checks.value_counts(violations, "bdate")


def dimension_key(star: Star, check: str) -> DataFrame:
    """Return duplicate keys with their ``duplicate_count``, for a ``DIMENSION_KEYS`` check."""
    dimension, column = DIMENSION_KEYS[check]
    return checks.find_duplicate_values(
        getattr(star, dimension), column, "duplicate_count"
    )


def fact_orphans(star: Star) -> DataFrame:
    """Return fact rows missing a customer or a product, with any matched dimension attributes."""
    dimensions = [
        (star.dim_customers, "customer_key"),
        (star.dim_products, "product_key"),
    ]
    return find_orphans(star.fact_sales, dimensions)


def build_silver_checks(
    silver: LayerReader, raw_sales: DataFrame, as_of: date
) -> dict[str, Check]:
    """Build the sixteen checks that run after a silver load, keyed by name."""
    return {
        **{check: partial(primary_key, silver, check) for check in PRIMARY_KEYS},
        **{
            check: partial(padded_text, silver, check)
            for check in WHITESPACE_CHECK_COLUMNS
        },
        **{check: partial(domain, silver, check) for check in DOMAINS},
        "product_cost": partial(product_cost, silver(feeds.PRODUCTS)),
        "product_date_order": partial(product_date_order, silver(feeds.PRODUCTS)),
        "raw_due_date": partial(raw_due_date, raw_sales),
        "sales_date_order": partial(sales_date_order, silver(feeds.SALES)),
        "sales_arithmetic": partial(sales_arithmetic, silver(feeds.SALES)),
        "birthdate_range": partial(birthdate_range, silver(feeds.DEMOGRAPHICS), as_of),
    }


def build_gold_checks(star: Star) -> dict[str, Check]:
    """Build the key uniqueness and referential integrity checks, keyed by name."""
    uniqueness_checks = {
        check: partial(dimension_key, star, check) for check in DIMENSION_KEYS
    }
    return {**uniqueness_checks, "fact_orphans": partial(fact_orphans, star)}
