"""Tests for broadcast, shuffle and write volume in the large jobs, using synthetic data."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, translate

from starmart.jobs import gold
from starmart.operators import sizes
from starmart.operators.cube import exact_cube
from starmart.operators.distinct import distinct_subtotals
from starmart.plans.reports import report_products
from starmart.plans.star import StoredStar
from starmart.queries import inputs, layers, streams
from starmart.storage import merge
from starmart.storage.merge import stage_in_parts, stage_merge
from tests.made_up import write_extract
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_rows,
    run_sql_definition,
    collect_rows,
    settings,
    count_shuffled_rows,
    table,
    written_plans,
)

DAY = date(2026, 1, 1)
CUSTOMERS, PRODUCTS, LINES = 2000, 400, 8000


def make_customer(customer_id, name="Ana"):
    return (customer_id, f"KN{customer_id}", name, None, None, None, DAY)


def make_sales_line(line_index):
    order_id = line_index // 2
    product_id = line_index * 7919 % 8009 % PRODUCTS
    order_date = 20250105 + order_id % 3 * 100
    return (
        f"O{order_id}",
        f"P-{product_id}",
        order_id % CUSTOMERS,
        order_date,
        0,
        0,
        10,
        1,
        10,
    )


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    products = [
        (n, f"AA-B{n % 7}-P-{n}", "Cap", 3, "M", None, None) for n in range(PRODUCTS)
    ]
    tables = {
        "crm_cust_info": [
            make_customer(customer_id) for customer_id in range(CUSTOMERS)
        ],
        "crm_prd_info": products,
        "crm_sales_details": [
            make_sales_line(line_index) for line_index in range(LINES)
        ],
        "erp_loc_a101": [("TWICE", "DE"), ("TWICE", "US")],
    }
    return write_extract(tmp_path_factory.mktemp("shop"), tables)


def test_report_broadcasts_each_dimension_once(spark, shop_dir):
    with written_plans() as plans:
        layers.report_products(spark, shop_dir)

    for join_key in ("customer_id", "product_number"):
        assert "".join(plans).count(f"BroadcastHashJoin [{join_key}#") == 1
    assert "BroadcastHashJoin [product_key#" not in plans[-1]


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return inputs.create_full_warehouse(
        spark, shop_dir, ["dim_customers", "dim_products", "fact_sales"]
    )


def test_cube_shuffles_each_distinct_value_once_across_cells(spark):
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id % 4 AS x", "id % 5 AS y", "id div 20 AS who"
    )

    def check_cube():
        cube_df = exact_cube(
            df, {"x": "all_x", "y": "all_y"}, {"n": lit(1)}, {"people": "who"}
        )
        assert [row.people for row in cube_df.collect()] == [1000] * 30

    assert count_shuffled_rows(spark, check_cube) < 4000


@pytest.mark.parametrize("bytes_per_core", [1, 2**24])
def test_merge_does_not_shuffle_unchanged_rows(
    spark, warehouse, monkeypatch, bytes_per_core
):
    monkeypatch.setattr(
        merge, "REWRITTEN_BYTES_PER_CORE", bytes_per_core, raising=False
    )
    table_name = "silver.lines"
    target_df = spark.range(5000).withColumn("v", lit(0))
    warehouse.publish(
        {table_name: stage_in_parts(warehouse, table_name, target_df, "id % 4")}
    )
    updates_df = spark.range(3).withColumn("v", lit(1))

    def publish_merge():
        warehouse.publish(
            {table_name: stage_merge(warehouse, table_name, updates_df, "id")}
        )

    assert count_shuffled_rows(spark, publish_merge) < 200
    assert_same_rows(
        warehouse.published(table_name), [(n, int(n < 3)) for n in range(5000)]
    )


def test_batch_larger_than_fact_table_skips_semi_join(spark, shop_dir):
    with written_plans() as plans:
        reports_df = streams.stream_reports(spark, shop_dir)

    assert "LeftSemi" not in "".join(plans)
    assert reports_df.agg(F.sum("total_sales")).first()[0] == 2 * 10 * LINES


@pytest.mark.parametrize("part_by", [None, "id % 2"])
def test_stored_tables_are_compressed_with_zstandard(spark, warehouse, part_by):
    files = (
        warehouse.stage("silver.lines", spark.range(4), part_by)
        .scan(spark)
        .inputFiles()
    )
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_report_shuffles_fact_once_and_counts_skewed_product_exactly(spark, shop):
    fact_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "string(id div 20) AS order_number",
        "if(id % 5 = 0, 0, id % 100) + 1 AS product_key",
        "nullif(id % 3001, 0) AS customer_key",
        *(
            f"DATE '2025-01-05' AS {date_type}_date"
            for date_type in ("order", "shipping", "due")
        ),
        *("10L AS sales_amount", "3 AS quantity", "3L AS price"),
    )
    star = StoredStar(
        shop.read("gold.dim_customers"), shop.read("gold.dim_products"), fact_df
    )

    def check_report():
        [skewed] = (
            row for row in report_products(star, DAY).collect() if row.product_key == 1
        )
        assert (skewed.total_orders, skewed.total_customers, skewed.total_sales) == (
            1500,
            3000,
            60_000,
        )
        assert skewed.avg_selling_price == 3.3

    assert count_shuffled_rows(spark, check_report) < 40_000


@pytest.mark.parametrize("frequent", ["id", "7", "NULL", "if(id % 2 = 0, 7, NULL)"])
def test_distinct_subtotals_are_exact_and_do_not_salt_non_skewed_keys(
    spark, capsys, frequent
):
    df = spark.range(0, 9000, 1, 4).selectExpr(
        f"if(id % 3 = 0, {frequent}, nullif(id % 1000, 1)) AS k",
        "string(nullif(id % 7, 0)) AS a",
        "nullif(id div 2000, 0) AS b",
        "id AS v",
    )
    subtotals_df = distinct_subtotals(
        df, "k", {"x": "a", "y": "b"}, F.sum("v").alias("total")
    )

    subtotals_df.explain()
    assert re.search(r"Aggregate\(keys=\[k#\d+L\]", capsys.readouterr().out)
    assert_same_rows(
        subtotals_df.groupBy("k").sum("x", "y", "total"),
        df.groupBy("k").agg(count_distinct("a"), count_distinct("b"), F.sum("v")),
    )


def test_dictionary_encoding_falls_back_to_plain_only_for_high_cardinality(
    spark, warehouse
):
    df = spark.range(0, 120_000, 1, 1).selectExpr("id % 50 AS code", "id div 3 AS key")
    [file] = warehouse.stage("silver.lines", df).scan(spark).inputFiles()

    row_group = pq.read_metadata(file.removeprefix("file://")).row_group(0)
    assert ["PLAIN" in row_group.column(n).encodings for n in range(2)] == [False, True]


def test_large_fact_is_partitioned_by_month_without_shuffle(
    spark, shop_dir, monkeypatch
):
    monkeypatch.setattr(gold, "SALES_BYTES_PER_TASK", 4096, raising=False)
    original_conf = spark.conf.getAll

    with written_plans() as plans:
        warehouse = inputs.create_gold_warehouse(spark, shop_dir, gold.STAR_OBJECTS)

    [plan] = (plan for plan in plans if "_customer_id" in plan)
    assert "Exchange hashpartitioning" not in plan
    assert spark.conf.getAll == original_conf
    assert_same_rows(
        warehouse.published(gold.FACT), run_sql_definition(shop_dir, "fact_sales")
    )
    fact_table = warehouse.table(gold.FACT)
    assert fact_table.parts == {"202501", "202502", "202503"}
    order_dates_df = (
        fact_table.only(["202502"]).scan(spark).select("order_date").distinct()
    )
    assert_same_rows(order_dates_df, [(date(2025, 2, 5),)])


@pytest.mark.parametrize(
    ("room", "join"), [(2**26, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_shuffle_joins_drop_matched_product_numbers_and_sort_only_above_hash_size_limit(
    spark, capsys, monkeypatch, room, join
):
    monkeypatch.setattr(sizes, "HASHED_BYTES_PER_TASK", room, raising=False)
    sales_df = spark.range(0, 6000, 1, 4).selectExpr(
        "string(id) AS sls_ord_num",
        "'P-' || nullif(id % 300, 0) AS sls_prd_key",
        "if(id % 3 = 0, 7, nullif(id % 500, 1)) AS sls_cust_id",
        *(
            f"DATE '2025-01-05' AS sls_{date_type}_dt"
            for date_type in ("order", "ship", "due")
        ),
        *("10L AS sls_sales", "1 AS sls_quantity", "10L AS sls_price"),
    )
    customers_df = spark.range(410).selectExpr(
        "id AS customer_key", "id % 400 AS customer_id"
    )
    products_df = spark.range(250).selectExpr(
        "id AS product_key", "'P_' || id AS product_number"
    )

    with settings(spark, LARGE_SCALE_SETTINGS):
        fact_df = gold.build_stored_fact(sales_df, customers_df, products_df)
        fact_df.explain()
        actual_rows = collect_rows(fact_df)

    plan = capsys.readouterr().out
    assert re.findall("ShuffledHashJoin|SortMergeJoin", plan) == [join, join]
    assert (
        "WHEN isnull(product_key" in plan.partition("hashpartitioning(customer_id")[2]
    )
    joined_df = (
        sales_df.withColumn("product_number", translate("sls_prd_key", "-", "_"))
        .join(products_df, "product_number", "left")
        .join(customers_df, col("sls_cust_id") == col("customer_id"), "left")
    )
    expected_df = joined_df.selectExpr(
        *("sls_ord_num", "product_key", "customer_key", *sales_df.columns[3:]),
        "if(product_key IS NULL, product_number, NULL)",
        "if(customer_key IS NULL, sls_cust_id, NULL)",
    )
    assert_same_rows(actual_rows, expected_df)
