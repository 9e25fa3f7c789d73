import math
import random
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col

from starmart.functions.arithmetic import int_div, int_mean, mean_ratio, format_percent
from starmart.functions.dates import month_diff, parse_int_date, year_diff
from starmart.plans.bands import AGE_GROUPS, COST_RANGES, REVENUE_BANDS, SegmentRule
from tests.support import assert_same_rows, table


def assert_expression_results(spark, schema, expression, cases):
    """Check the expression against each case, given as (*input_values, expected_value)."""
    input_df = table(spark, schema, [case[:-1] for case in cases])
    assert_same_rows(input_df.select("*", expression), cases)


def test_division_truncates_toward_zero(spark):
    cases = [(7, 2, 3), (-7, 2, -3), (7, -2, -3), (7, 0, None), (None, 2, None)]
    assert_expression_results(
        spark, "a bigint, b int", int_div(col("a"), col("b")), cases
    )


def test_integer_mean_truncates_and_skips_nulls(spark):
    rows = [(1, 1), (1, 2), (1, None), (2, -1), (2, -2), (3, None)]
    means_df = table(spark, "k int, v int", rows).groupBy("k").agg(int_mean("v"))
    assert_same_rows(means_df, [(1, 1), (2, -1), (3, None)])


def test_percentages_round_halves_away_from_zero_and_drop_trailing_zeros(spark):
    cases = [
        (1, 2, "50%"),
        (1, 1, "100%"),
        (1, 3, "33.33%"),
        (2, 3, "66.67%"),
        (1, 200, "0.5%"),
        (57, 20_000, "0.29%"),
        (-57, 20_000, "-0.29%"),
        (-1, 10**9, "0%"),
        (25, 2, "1250%"),
        (3 * 10**18, 9 * 10**18, "33.33%"),
        (None, 5, "%"),
        (None, None, "%"),
        (5, 0, None),
    ]
    assert_expression_results(
        spark, "a bigint, b bigint", format_percent(col("a"), col("b")), cases
    )


def test_mean_ratio_matches_exact_arithmetic_including_rounding_ties(spark):
    rng = random.Random(3)
    groups = [
        [(rng.randint(-20, 40), rng.choice([1, 3, 3, 6, 12, -3])) for _ in range(4)]
        for _ in range(2000)
    ]
    means = [sum(Fraction(a, b) for a, b in group) / len(group) for group in groups]
    assert sum((mean * 10).denominator == 2 for mean in means) > 20

    valid_rows = [(key, a, b) for key, group in enumerate(groups) for a, b in group]
    invalid_rows = [(0, 5, 0), (0, None, 1), (0, 5, None), (-1, 5, 0)]
    actual_df = (
        table(spark, "k int, a bigint, b int", valid_rows + invalid_rows)
        .groupBy("k")
        .agg(mean_ratio(col("a"), col("b"), places=1))
    )

    tenths = [
        math.copysign(math.floor(abs(mean) * 10 + Fraction(1, 2)), mean)
        for mean in means
    ]
    assert_same_rows(
        actual_df, [(-1, None), *((key, n / 10) for key, n in enumerate(tenths))]
    )


def test_parse_int_date_accepts_only_valid_yyyymmdd_values(spark):
    cases = [
        (20000229, date(2000, 2, 29)),
        (10000101, date(1000, 1, 1)),
        (15821010, date(1582, 10, 10)),
        (99991231, date(9999, 12, 31)),
        *(
            (invalid, None)
            for invalid in (19000229, 20230230, 20231301, 20230100, 9991231, 120230101)
        ),
        *((invalid, None) for invalid in (0, -20230101, 2**31 - 1, -(2**31), None)),
    ]
    assert_expression_results(spark, "n int", parse_int_date(col("n")), cases)


@pytest.mark.parametrize("year", [1900, 2000, 2023, 2024])
def test_parse_int_date_matches_calendar_for_entire_year(spark, year):
    candidates_df = spark.range(year * 10_000, (year + 1) * 10_000).select(
        col("id").cast("int")
    )
    days = [date(year, 1, 1) + timedelta(offset) for offset in range(366)]

    assert_same_rows(
        candidates_df.withColumn("day", parse_int_date(col("id"))).dropna(),
        [(int(f"{day:%Y%m%d}"), day) for day in days if day.year == year],
    )


def test_year_and_month_diff_count_calendar_boundaries(spark):
    date_diffs = array(year_diff("a", "b"), month_diff("a", "b"))
    cases = [
        (date(2000, 1, 31), date(2000, 2, 1), [0, 1]),
        (date(2000, 1, 1), date(2000, 12, 31), [0, 11]),
        (date(2000, 12, 31), date(2001, 1, 1), [1, 1]),
        (date(2001, 3, 1), date(2000, 12, 31), [-1, -3]),
    ]
    assert_expression_results(spark, "a date, b date", date_diffs, cases)


def test_vip_and_regular_segments_require_one_year_of_history_and_non_null_spend(spark):
    cases = [
        (12, 5001, "VIP"),
        (12, 5000, "Regular"),
        (11, 9000, "New"),
        (12, None, "New"),
        (None, 9000, "New"),
    ]
    segment = SegmentRule().segment(col("months"), col("spend"))
    assert_expression_results(spark, "months int, spend bigint", segment, cases)


@pytest.mark.parametrize(
    "bands, labels",
    [
        (AGE_GROUPS, {19: "Under 20", 20: "20-29", 49: "40-49", 50: "50 and above"}),
        (AGE_GROUPS, {None: "50 and above"}),
        (
            COST_RANGES,
            {-1: "below 100", 99: "below 100", 100: "100-500", 500: "100-500"},
        ),
        (COST_RANGES, {501: "500-1000", 1000: "500-1000", 1001: "above 1000"}),
        (
            REVENUE_BANDS,
            {None: "Low-Performers", 9999: "Low-Performers", 10_000: "Mid-Range"},
        ),
        (REVENUE_BANDS, {50_000: "Mid-Range", 50_001: "High-Performers"}),
    ],
)
def test_band_boundaries(spark, bands, labels):
    assert_expression_results(spark, "v int", bands.label("v"), list(labels.items()))
