"""Test that stored and derived star schemas give the same results with broadcast and shuffle joins."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs.gold import STAR_OBJECTS, published_star
from starmart.queries import inputs
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    run_sql_definition,
    settings,
)

UNITS_BY_COUNTRY_SQL = """
    SELECT country, date_trunc('year', order_date)::DATE, sum(quantity)::BIGINT, max(price)
    FROM result WHERE order_date IS NOT NULL GROUP BY ALL
"""


def units_by_country(star):
    return star.totals(
        "country", period="year", units=(F.sum, "quantity"), top=(F.max, "price")
    )


@pytest.fixture(scope="module", params=["stored", "derived"])
def star(request, spark, odd_dir):
    if request.param == "derived":
        return inputs.build_star(spark, odd_dir)
    return published_star(inputs.create_gold_warehouse(spark, odd_dir, STAR_OBJECTS))


@pytest.mark.parametrize(
    "overrides", [{}, LARGE_SCALE_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_lines_and_totals_match_fully_joined_star_schema(
    spark, odd_dir, star, overrides
):
    with settings(spark, overrides):
        assert_same_rows(
            star.lines("order_number", "category"),
            run_sql_definition(
                odd_dir, "star_lines", "SELECT order_number, category FROM result"
            ),
        )
        assert_same_rows(
            units_by_country(star),
            run_sql_definition(odd_dir, "star_lines", UNITS_BY_COUNTRY_SQL),
        )
