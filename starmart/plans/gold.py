"""Silver to gold: build two dimensions with dense surrogate keys, and the sales fact table.

Natural keys are not deduplicated here. A duplicate ERP customer number, or a product with two
open versions, causes join fan-out, which the gold quality checks report. Surrogate keys are not
stable across builds, because a new row renumbers every row that sorts after it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.functions.text import hyphens_to_underscores
from starmart.operators.cleansing import prefer_source
from starmart.operators.joins import enrich, left_join_lookups
from starmart.operators.numbering import add_row_numbers
from starmart.operators.skew import hot_keys
from starmart.operators.versions import filter_current_versions

# Gold column names, mapped to their silver source columns.
CUSTOMER_COLUMNS = {
    "customer_id": "cst_id",
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
    "country": "cntry",
    "marital_status": "cst_marital_status",
    "gender": "cst_gndr",
    "birthdate": "bdate",
    "create_date": "cst_create_date",
}
PRODUCT_COLUMNS = {
    "product_id": "prd_id",
    "product_number": "prd_key",
    "product_name": "prd_nm",
    "category_id": "cat_id",
    "category": "cat",
    "subcategory": "subcat",
    "maintenance": "maintenance",
    "cost": "prd_cost",
    "product_line": "prd_line",
    "start_date": "prd_start_dt",
}
LINE_COLUMNS = {
    "order_number": "sls_ord_num",
    "product_number": "sls_prd_key",
    "customer_id": "sls_cust_id",
    "order_date": "sls_order_dt",
    "shipping_date": "sls_ship_dt",
    "due_date": "sls_due_dt",
    "sales_amount": "sls_sales",
    "quantity": "sls_quantity",
    "price": "sls_price",
}
SURROGATE_KEYS = {"product_number": "product_key", "customer_id": "customer_key"}
FACT_COLUMNS = tuple(SURROGATE_KEYS.get(name, name) for name in LINE_COLUMNS)

# Sort order for surrogate key assignment. Only identical rows can tie.
CUSTOMER_SORT_COLUMNS = ("customer_id", "country", "gender", "birthdate")
PRODUCT_SORT_COLUMNS = tuple(
    dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMNS])
)


def select_existing_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, ignoring any that are not in ``df``."""
    return df.select(*(name for name in df.columns if name in columns))


def _select_and_rename(df: DataFrame, column_mapping: dict[str, str]) -> DataFrame:
    return df.select(*column_mapping.values()).toDF(*column_mapping)


def build_customer_rows(
    customers: DataFrame, demographics: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich CRM customers with ERP birthdate and country. Prefer the CRM gender when known."""
    join_key = col("cid").alias("cst_key")
    joined = left_join_lookups(
        customers,
        [
            (demographics.select(join_key, "bdate", "gen"), "cst_key"),
            (locations.select(join_key, "cntry"), "cst_key"),
        ],
        find_hot_keys=partial(hot_keys, unique_by="cst_id"),
    )
    return _select_and_rename(
        prefer_source(joined, "cst_gndr", "gen"), CUSTOMER_COLUMNS
    )


def build_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Enrich current product versions with their ERP category."""
    category_lookup = categories.select(
        col("id").alias("cat_id"), "cat", "subcat", "maintenance"
    )
    current_products = filter_current_versions(products, "prd_end_dt")
    return _select_and_rename(
        enrich(current_products, category_lookup, "cat_id"), PRODUCT_COLUMNS
    )


def build_sales_lines(
    sales: DataFrame, normalize_product_key: bool = True
) -> DataFrame:
    """Rename sales columns to their gold names, keeping the natural keys.

    Product numbers use hyphens in sales but underscores in cleansed products, so the sales side is
    normalized to match. With ``normalize_product_key=False``, hyphenated numbers never match.
    """
    if normalize_product_key:
        sales = sales.withColumn("sls_prd_key", hyphens_to_underscores("sls_prd_key"))
    return _select_and_rename(sales, LINE_COLUMNS)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Assign surrogate keys to the output of ``build_customer_rows``."""
    return add_row_numbers(customers, CUSTOMER_SORT_COLUMNS, "customer_key")


def dim_products(products: DataFrame) -> DataFrame:
    """Assign surrogate keys to the output of ``build_product_rows``."""
    return add_row_numbers(products, PRODUCT_SORT_COLUMNS, "product_key")


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    normalize_product_key: bool = True,
    clear_matched_keys: bool = False,
) -> DataFrame:
    """Left join silver sales lines to both dimensions. Unmatched lines get null surrogate keys.

    Sales join to the current product version regardless of order date. ``columns`` may include any
    sales or dimension column; the rest are pruned before the joins. With ``clear_matched_keys``,
    a natural key is kept only where its surrogate key is null.
    """
    lines = select_existing_columns(
        build_sales_lines(sales, normalize_product_key), *SURROGATE_KEYS, *columns
    )
    dimensions = {"product_number": products, "customer_id": customers}
    lookups = [
        (select_existing_columns(df, key, *columns), key)
        for key, df in dimensions.items()
    ]
    replaced_by = SURROGATE_KEYS if clear_matched_keys else None
    return left_join_lookups(
        lines, lookups, replaced_by=replaced_by, prefer_hash=True
    ).select(*columns)
