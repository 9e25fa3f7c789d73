"""Check physical plans for expected optimizations and unwanted operators."""

import re

import pytest

from starmart.jobs import suites
from starmart.jobs.gold import STAR_OBJECTS, published_star
from starmart.plans import exploration, reports
from starmart.queries import inputs, quality
from starmart.sources.archive import archived_lines
from starmart.sources.csv_files import parse_lines, rejected_lines
from starmart.sources.extract import Extract
from starmart.sources.feeds import FEEDS
from tests.support import LARGE_SCALE_SETTINGS, settings

# The JVM does not JIT-compile larger methods, so they run interpreted and about ten times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return published_star(inputs.create_gold_warehouse(spark, small_dir, STAR_OBJECTS))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_cleansing_sales_needs_no_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(inputs.read_silver_sales(spark, small_dir))


def test_row_level_check_pushes_down_filters_and_prunes_columns(
    spark, small_dir, plan_of
):
    plan = plan_of(quality.dq_raw_due_date(spark, small_dir))

    assert "PushedFilters: [Or(LessThan(sls_due_dt,19000101)" in plan
    assert (
        "ReadSchema: struct<sls_ord_num:string,sls_prd_key:string,sls_due_dt:int>"
        in plan
    )


def max_method_size(code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def test_parsed_date_filter_codegen_stays_under_jit_limit(spark, small_dir, plan_of):
    code = plan_of(quality.dq_sales_date_order(spark, small_dir), "codegen")
    assert max_method_size(code) < JIT_LIMIT_BYTES


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.table)
def test_csv_parsing_splits_each_line_once_and_stays_under_jit_limit(
    spark, small_dir, plan_of, feed
):
    parsed = parse_lines(
        archived_lines(Extract(spark, small_dir).archive(), feed), feed
    )

    for df in (parsed, rejected_lines(parsed)):
        assert plan_of(df).count("split(") == 1
        assert max_method_size(plan_of(df, "codegen")) < JIT_LIMIT_BYTES


def test_rankings_prune_columns_and_avoid_global_sort(star, plan_of):
    plan = plan_of(exploration.top_products(star))

    assert "ReadSchema: struct<product_key:bigint,sales_amount:bigint>" in plan
    assert "ReadSchema: struct<product_key:bigint,product_name:string>" in plan
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_analyses_broadcast_only_hot_keys_and_avoid_python_udfs_and_cross_joins(
    spark, star, plan_of
):
    as_of = inputs.EXTRACT_DATE
    with settings(spark, LARGE_SCALE_SETTINGS):
        analyses = {
            **suites.exploration_suite(star, as_of),
            **suites.analytics_suite(star),
        }
        results = {name: analysis() for name, analysis in analyses.items()}
        results["customers"] = reports.report_customers(star, as_of)
        results["products"] = reports.report_products(star, as_of)

        for name, df in results.items():
            plan = plan_of(df, "simple")
            broadcast_inputs = re.findall("BroadcastExchange.*\n(.*)", plan)
            assert all(" AS _hot_key" in node for node in broadcast_inputs), name
            assert not re.search("Python|Cartesian|NestedLoop", plan), name
