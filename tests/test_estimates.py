"""Tests that approximate aggregates stay within their error bounds of the exact results."""

import pandas as pd
import pytest

from starmart.plans.estimates import QUANTILES
from starmart.queries import analytics
from starmart.sources.extract import Extract
from starmart.sources.feeds import FEEDS
from tests.support import run_sql_definition, collect_rows

EXACT_ACTIVITY_SQL = """
    SELECT month::DATE, count(*) FILTER (age = 0), count(DISTINCT sls_cust_id) FILTER (age = 0),
        count(DISTINCT sls_ord_num) FILTER (age = 0), count(DISTINCT sls_cust_id)
    FROM (SELECT DISTINCT date_trunc('month', sls_order_dt) AS month FROM result),
        LATERAL (SELECT *, date_diff('month', sls_order_dt, month) AS age FROM result)
    WHERE age BETWEEN 0 AND 11
    GROUP BY month
"""
ORDER_VALUES_SQL = """
    SELECT year(min(sls_order_dt)) AS order_year, sum(sls_sales)::BIGINT AS amount
    FROM result
    WHERE sls_ord_num IS NOT NULL
    GROUP BY sls_ord_num
    HAVING order_year IS NOT NULL AND amount IS NOT NULL
"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def about(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_active_customers(spark, data_dir):
    estimated = collect_rows(analytics.approx_active_customers(spark, data_dir))

    exact = collect_rows(
        run_sql_definition(data_dir, "silver_sales", EXACT_ACTIVITY_SQL)
    )
    assert sorted(estimated) == [
        (*row[:2], *map(about, row[2:])) for row in sorted(exact)
    ]


def test_order_value_quantiles(spark, data_dir):
    estimated = analytics.approx_order_value_quantiles(spark, data_dir).collect()

    orders_pdf: pd.DataFrame = run_sql_definition(
        data_dir, "silver_sales", ORDER_VALUES_SQL
    ).to_pandas()
    assert sorted(row.order_year for row in estimated) == sorted(
        set(orders_pdf.order_year)
    )
    for row in estimated:
        amounts = orders_pdf.amount[orders_pdf.order_year == row.order_year]
        assert row.total_orders == len(amounts)
        assert (row.min_value, row.max_value) == (amounts.min(), amounts.max())
        for column, quantile in QUANTILES.items():
            lower_rank = (amounts < row[column]).mean()
            upper_rank = (amounts <= row[column]).mean()
            assert lower_rank - 0.005 <= quantile <= upper_rank + 0.005


def test_column_cardinality(spark, data_dir):
    estimated = collect_rows(analytics.approx_column_cardinality(spark, data_dir))

    expected = []
    for feed in FEEDS:
        for column, values in (
            Extract(spark, data_dir).read(feed).toArrow().to_pydict().items()
        ):
            non_null_values = [value for value in values if value is not None]
            expected.append(
                (
                    feed.table,
                    column,
                    len(non_null_values),
                    about(len(set(non_null_values))),
                )
            )
    assert sorted(estimated) == sorted(expected)
    assert all(
        distinct_count <= non_null_count
        for _, _, non_null_count, distinct_count in estimated
    )
