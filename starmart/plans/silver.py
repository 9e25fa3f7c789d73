"""Bronze to silver: cleansing rules for each feed.

Columns outside a feed's schema pass through, so deliveries and streams can share the same rules.
Only customer cleansing changes the row count.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, localtimestamp, struct

from starmart.operators import cleansing
from starmart.operators.versions import keep_latest, with_validity_ranges
from starmart.sources import feeds

# Reads a feed's DataFrame from the bronze or silver layer.
LayerReader = Callable[[feeds.Feed], DataFrame]

# Source system codes, mapped to their business labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Source system key formats.
PRODUCT_KEY_PARTS = {"cat_id": slice(0, 5), "prd_key": slice(6, None)}
ERP_ID_PREFIX = "NAS"
ERP_ID_SEPARATOR = "-"

EARLIEST_BIRTHDATE = date(1925, 1, 1)
PRODUCT_DEFAULTS = {"prd_cost": 0}

# Raw columns that break ties between records with the same date, so results are deterministic.
CUSTOMER_TIEBREAKERS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
VERSION_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line")

LOAD_TIME_COLUMN = "dwh_create_date"
NAME_COLUMNS = ("cst_firstname", "cst_lastname")
SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")


def customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer ID, cleansed. Records with a null ID are dropped."""
    return standardize_customers(deduplicate_customers(raw))


def deduplicate_customers(raw: DataFrame, count_as: str | None = None) -> DataFrame:
    """Keep the latest raw record per customer ID, treating a null create date as the oldest."""
    return keep_latest(
        raw, "cst_id", ["cst_create_date", *CUSTOMER_TIEBREAKERS], count_as
    )


def standardize_customers(raw: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender for each record."""
    return (
        raw.transform(cleansing.trim_text, NAME_COLUMNS)
        .transform(cleansing.decode_codes, "cst_marital_status", MARITAL_STATUSES)
        .transform(cleansing.decode_codes, "cst_gndr", CRM_GENDERS)
    )


def products(raw: DataFrame) -> DataFrame:
    """Derive version end dates, split the product key, fill null costs and decode product lines."""
    return (
        with_derived_end_dates(raw)
        .withColumn("prd_start_dt", col("prd_start_dt").cast("date"))
        .transform(cleansing.split_composite_key, "prd_key", PRODUCT_KEY_PARTS)
        .transform(cleansing.fill_defaults, PRODUCT_DEFAULTS)
        .transform(cleansing.decode_codes, "prd_line", PRODUCT_LINES)
        .select("prd_id", "cat_id", *(name for name in raw.columns if name != "prd_id"))
    )


def with_derived_end_dates(raw: DataFrame) -> DataFrame:
    """Replace manually entered end dates with the day before the next version starts.

    Versions are partitioned by the full raw key, so a product that changes category starts a
    separate version history.
    """
    return with_validity_ranges(
        raw, "prd_key", "prd_start_dt", "prd_end_dt", VERSION_TIEBREAKERS
    )


def sales(raw: DataFrame) -> DataFrame:
    """Parse integer dates and repair amounts and prices in sales lines."""
    parsed = cleansing.parse_int_dates(raw, SALES_DATE_COLUMNS)
    return cleansing.repair_amount_and_price(parsed, *SALES_MEASURE_COLUMNS)


def sales_with_raw(raw: DataFrame) -> DataFrame:
    """Cleanse sales lines, keeping the original values in a ``raw`` struct column."""
    return sales(raw.withColumn("raw", struct(*feeds.SALES.columns)))


def cleanse_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Normalize IDs to CRM customer numbers, null out-of-range birthdates and decode gender."""
    return (
        raw.transform(cleansing.strip_key_prefix, "cid", ERP_ID_PREFIX)
        .transform(cleansing.null_out_of_range, "bdate", EARLIEST_BIRTHDATE, as_of)
        .transform(cleansing.decode_codes, "gen", ERP_GENDERS)
    )


def locations(raw: DataFrame) -> DataFrame:
    """Normalize IDs to CRM customer numbers and standardize country names."""
    normalized = cleansing.strip_key_separators(raw, "cid", ERP_ID_SEPARATOR)
    return cleansing.standardize_names(normalized, "cntry", COUNTRY_ALIASES)


def categories(raw: DataFrame) -> DataFrame:
    """Return categories unchanged; the quality checks report any issues."""
    return raw


def cleanse(feed: feeds.Feed, raw: DataFrame, as_of: date) -> DataFrame:
    """Apply the cleansing rules for the given feed."""
    rules = {
        feeds.CUSTOMERS: customers,
        feeds.PRODUCTS: products,
        feeds.SALES: sales,
        feeds.DEMOGRAPHICS: lambda df: cleanse_demographics(df, as_of),
        feeds.LOCATIONS: locations,
        feeds.CATEGORIES: categories,
    }
    return rules[feed](raw)


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load timestamp column before a write. Defaults to the session's local time."""
    load_time = (
        lit(loaded_at.isoformat()).cast("timestamp_ntz")
        if loaded_at
        else localtimestamp()
    )
    return df.withColumn(LOAD_TIME_COLUMN, load_time)


def get_silver_schema(feed: feeds.Feed) -> dict[str, str]:
    """Return the column names and types of a feed's silver table."""
    schema = dict(feed.columns)
    if feed is feeds.PRODUCTS:
        schema = {"prd_id": "bigint", "cat_id": "string"} | schema
        schema |= {"prd_start_dt": "date", "prd_end_dt": "date"}
    if feed is feeds.SALES:
        schema |= dict.fromkeys(SALES_DATE_COLUMNS, "date")
        schema |= {"sls_sales": "bigint", "sls_price": "bigint"}
    return schema | {LOAD_TIME_COLUMN: "timestamp_ntz"}
