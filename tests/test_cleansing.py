"""Tests for the silver and gold transformation rules, using hand-computed expected results."""

from datetime import date, datetime

import pytest

from starmart.plans import gold, quality, silver
from starmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import assert_same_rows, settings, table

AS_OF = date(2002, 1, 1)


def test_amount_and_price_are_repaired_independently_from_raw_values(spark):
    cases = {
        (20, 2, 10): (20, 10),
        (None, 2, 10): (20, 10),
        (-20, 2, 10): (20, 10),
        (25, 2, 10): (20, 10),
        (25, 2, None): (25, 12),
        (50, 2, -10): (20, 25),
        (50, 2, 0): (0, 25),
        (None, 2, -10): (20, None),
        (-7, 2, None): (None, -3),
        (20, 0, None): (20, None),
        (None, 2, None): (None, None),
        (5, 2_000_000_000, 3000): (6_000_000_000_000, 3000),
        (-(2**31), -1, -(2**31)): (-(2**31), 2**31),
    }
    raw_df = table(
        spark, SALES.ddl, [("O", "P", 1, 0, 0, 0, *measures) for measures in cases]
    )

    cleansed_df = silver.sales_with_raw(raw_df).select(
        "raw.sls_sales", "sls_quantity", "raw.sls_price", "sls_sales", "sls_price"
    )

    expected = [
        raw_values + repaired_values for raw_values, repaired_values in cases.items()
    ]
    assert_same_rows(cleansed_df.toDF(*"abcde"), expected)


def test_customer_deduplication_takes_all_columns_from_latest_record(spark):
    records = [
        (1, "old", "A", "A", "S", "M", date(2000, 1, 1)),
        (1, " K1", " Ana\t", "  ", " m", "Female", date(2000, 6, 1)),
        (1, "undated", "Z", "Z", "S", "M", None),
        (None, "K2", "No", "Id", "S", "F", date(2001, 1, 1)),
    ]
    assert_same_rows(
        silver.customers(table(spark, CUSTOMERS.ddl, records)),
        [(1, " K1", "Ana\t", "", "Married", "n/a", date(2000, 6, 1))],
    )


def test_product_version_ends_day_before_next_version_starts(spark):
    versions = [
        (
            3,
            "AB-CD-XY-1",
            "Cap",
            7,
            "x",
            datetime(2000, 3, 1, 18),
            datetime(1990, 1, 1),
        ),
        (2, "AB-CD-XY-1", "Cap", -5, " r", datetime(2000, 3, 1, 9), None),
        (1, "AB-CD-XY-1", " Cap", None, "S", datetime(1999, 1, 1), None),
        (4, "AB", None, 1, None, None, None),
    ]
    leap_day = date(2000, 2, 29)
    march_first = date(2000, 3, 1)
    same_day_version = (2, "AB_CD", "XY_1", "Cap", -5, "Road", march_first, leap_day)

    cleansed_df = silver.products(table(spark, PRODUCTS.ddl, versions))

    assert_same_rows(
        cleansed_df,
        [
            (1, "AB_CD", "XY_1", " Cap", 0, "Other Sales", date(1999, 1, 1), leap_day),
            same_day_version,
            (3, "AB_CD", "XY_1", "Cap", 7, "n/a", march_first, None),
            (4, "AB", "", None, 1, "n/a", None, None),
        ],
    )
    assert_same_rows(quality.product_date_order(cleansed_df), [same_day_version])


def test_demographics_cleansing_strips_one_prefix_and_nulls_implausible_birthdates(
    spark,
):
    cases = {
        ("NASK1", date(1924, 12, 31), "female "): ("K1", None, "Female"),
        ("nasNASK1", date(1925, 1, 1), "M"): ("NASK1", date(1925, 1, 1), "Male"),
        (" NASK1", AS_OF, "Male\r"): (" NASK1", AS_OF, "n/a"),
        (None, date(2002, 1, 2), None): (None, None, "n/a"),
    }
    cleansed_df = silver.cleanse_demographics(
        table(spark, DEMOGRAPHICS.ddl, cases), AS_OF
    )
    assert_same_rows(cleansed_df, cases.values())


def test_countries_are_standardised_or_pass_through(spark):
    cases = {
        ("K-00-1", " de"): ("K001", "Germany"),
        (" K-2", "USA"): (" K2", "United States"),
        ("K3", "  "): ("K3", "n/a"),
        ("K4", " FRANCE "): ("K4", "FRANCE"),
        ("K5", "DE\r"): ("K5", "DE\r"),
        (None, None): (None, "n/a"),
    }
    assert_same_rows(
        silver.locations(table(spark, LOCATIONS.ddl, cases)), cases.values()
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_cleansed_output_matches_silver_schema(spark, feed):
    cleansed_df = silver.with_load_time(
        silver.cleanse(feed, table(spark, feed.ddl, []), AS_OF)
    )
    assert cleansed_df.dtypes == list(silver.get_silver_schema(feed).items())


def test_dates_do_not_depend_on_session_time_zone(spark):
    sales_row = ("O", "P", 1, 20111230, 20240101, 20241231, 1, 1, 1)
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        cleansed_df = silver.sales(table(spark, SALES.ddl, [sales_row])).select(
            *silver.SALES_DATE_COLUMNS
        )
        assert_same_rows(
            cleansed_df, [(date(2011, 12, 30), date(2024, 1, 1), date(2024, 12, 31))]
        )


def test_duplicate_erp_id_fans_out_customer_and_sales_rows(spark):
    customer_rows = [
        (5, "K5", "Ana", "B", "S", None, None),
        (9, "K9", "Cy", "D", "M", "M", None),
    ]
    customers_df = gold.dim_customers(
        gold.build_customer_rows(
            silver.customers(table(spark, CUSTOMERS.ddl, customer_rows)),
            table(
                spark,
                DEMOGRAPHICS.ddl,
                [("K5", None, "Female"), ("K9", None, "Female")],
            ),
            table(spark, LOCATIONS.ddl, [("K5", "Spain"), ("K5", "France")]),
        )
    )
    product_row = (1, "AB-CD-XY-1", "Cap", 5, "M", None, None)
    products_df = gold.dim_products(
        gold.build_product_rows(
            silver.products(table(spark, PRODUCTS.ddl, [product_row])),
            table(spark, CATEGORIES.ddl, []),
        )
    )
    sales_rows = [
        ("A", "XY-1", 5, 0, 0, 0, 1, 1, 1),
        ("B", "xy-1", 404, 0, 0, 0, 1, 1, 1),
    ]
    sales_df = silver.sales(table(spark, SALES.ddl, sales_rows))

    fact_df = gold.fact_sales(sales_df, customers_df, products_df)
    raw_key_fact_df = gold.fact_sales(
        sales_df, customers_df, products_df, normalize_product_key=False
    )

    assert_same_rows(
        customers_df.select("customer_key", "customer_id", "country", "gender"),
        [(1, 5, "France", "Female"), (2, 5, "Spain", "Female"), (3, 9, None, "Male")],
    )
    assert_same_rows(
        fact_df.select("order_number", "product_key", "customer_key"),
        [("A", 1, 1), ("A", 1, 2), ("B", None, None)],
    )
    assert_same_rows(raw_key_fact_df.select("product_key"), [(None,)] * 3)
