"""Tests for layer loads, failure handling and resuming. Malformed CSV lines are synthetic."""

from datetime import date, datetime
from threading import Event

import pytest

from starmart.jobs import inventory, suites
from starmart.jobs.bronze import attach_extract, load_bronze
from starmart.jobs.gold import (
    EMPTY_FACT,
    FACT,
    GOLD_OBJECTS,
    publish_gold,
    published_star,
)
from starmart.jobs.refresh import refresh, refresh_from_extract, resume_refresh
from starmart.jobs.runs import (
    AUDIT_TABLE,
    LoadFailed,
    LoadRejectedError,
    LoadRun,
    LoadStopped,
    StepResult,
    get_last_audit,
)
from starmart.jobs.silver import load_silver
from starmart.operators.summaries import union_all
from starmart.plans import quality
from starmart.plans.silver import LOAD_TIME_COLUMN
from starmart.queries import inputs, loads
from starmart.sources.extract import Extract
from starmart.sources.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.made_up import generate_edge_case_tables, write_csv_feeds, write_extract
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    reopen,
    collect_rows,
    table,
)

AS_OF = date(2026, 1, 1)
BRONZE_DEFINITIONS = [
    "customers",
    "products",
    "sales",
    "demographics",
    "locations",
    "categories",
]
STAR_TOTALS_SQL = "SELECT object_name, row_count, sales_total FROM result WHERE object_name NOT LIKE 'report%'"


def write_locations(directory, file_name, good, broken):
    lines = ["cid,cntry", *(f"K{n},DE" for n in range(good)), *["no comma"] * broken]
    (directory / file_name).write_text("\n".join(lines))


def get_audit_statuses(warehouse, attempt=1):
    audit_df = get_last_audit(warehouse).filter(f"attempt = {attempt}").orderBy("step")
    return [entry.status for entry in audit_df.collect()]


@pytest.fixture(scope="module")
def archived_dir(odd_dir, tmp_path_factory):
    """Write the accepted rows from the edge-case extract's archive as typed tables."""
    tables = {
        feed.table: collect_rows(run_sql_definition(odd_dir, f"bronze_{name}"))
        for feed, name in zip(FEEDS, BRONZE_DEFINITIONS, strict=True)
    }
    return write_extract(tmp_path_factory.mktemp("archived"), tables)


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    return inputs.create_full_warehouse(spark, odd_dir)


def test_error_limit_is_per_file_and_reload_is_idempotent(warehouse, tmp_path):
    write_locations(tmp_path, "loc_a101_1.csv", good=3, broken=2)
    write_locations(tmp_path, "loc_a101_2.csv", good=3, broken=2)

    for _ in range(2):
        load_bronze(
            LoadRun.start(warehouse), str(tmp_path), max_errors=2, tables=[LOCATIONS]
        )

    assert warehouse.published(LOCATIONS.bronze).count() == 6
    quarantined_df = warehouse.published(LOCATIONS.quarantine)
    assert_same_rows(quarantined_df.select("line_text"), [("no comma",)] * 4)


def test_tab_only_lines_over_error_limit_fail_table_load(warehouse, tmp_path):
    (tmp_path / "loc_a101.csv").write_text("cid,cntry\nK1,DE\n" + "\t\n" * 11)

    with pytest.raises(LoadRejectedError, match="has 11 rejected lines"):
        load_bronze(
            LoadRun.start(warehouse), str(tmp_path), tables=[LOCATIONS, DEMOGRAPHICS]
        )

    assert get_audit_statuses(warehouse) == ["failed", "skipped"]
    assert_same_rows(
        warehouse.published(LOCATIONS.quarantine).select("line_text"), [("\t",)] * 11
    )


def test_categories_and_quarantined_rows_match_sql_definitions(
    spark, warehouse, odd_dir
):
    run = LoadRun.start(warehouse)
    load_bronze(run, inputs.restore_csv_files(spark, odd_dir))
    load_silver(run, AS_OF, [CATEGORIES])

    quarantined_df = union_all(warehouse.published(feed.quarantine) for feed in FEEDS)
    assert_same_rows(quarantined_df, run_sql_definition(odd_dir, "bronze_rejects"))
    categories = collect_rows(run_sql_definition(odd_dir, "bronze_categories"))
    cleansed_df = warehouse.published(CATEGORIES.silver).drop(LOAD_TIME_COLUMN)
    assert_same_rows(warehouse.published(CATEGORIES.bronze), categories)
    assert_same_rows(cleansed_df, categories)
    padded_rows = [row for row in categories if row[0] in ("AA_CC", "DD_EE", None)]
    assert 0 < len(padded_rows) < len(categories)
    assert_same_rows(
        quality.padded_text(lambda feed: cleansed_df, "category_spaces"), padded_rows
    )


def test_gold_suite_reports_failing_rows_in_corrupted_star_schema(spark, warehouse):
    # Synthetic star schema with duplicate dimension keys and orphaned foreign keys.
    customers = [(1, 10), (1, 11), (2, 12), (3, 12)]
    products = [(5, "P"), (5, "Q"), (5, "R"), (6, "S")]
    fact_rows = [
        ("sound", 6, 2),
        ("no customer", 6, 9),
        ("no product", 9, 2),
        ("null", None, 3),
    ]
    fact_df = table(spark, EMPTY_FACT.ddl, [(*row, *[None] * 8) for row in fact_rows])
    warehouse.replace(FACT, fact_df)
    for name, schema, rows in [
        ("gold.dim_customers", "customer_key bigint, customer_id bigint", customers),
        ("gold.dim_products", "product_key bigint, product_number string", products),
    ]:
        warehouse.replace(name, table(spark, schema, rows))

    summary_df = suites.check_gold(warehouse, sales=fact_df.limit(3))

    assert dict(collect_rows(summary_df.select("check_name", "findings"))) == {
        "customer_key_unique": 1,
        "customer_id_unique": 1,
        "product_key_unique": 1,
        "product_number_unique": 0,
        "fact_orphans": 3,
        "fact_extra_rows": 1,
    }
    assert_same_rows(warehouse.published("quality.customer_key_unique"), [(1, 2)])
    assert_same_rows(warehouse.published("quality.product_key_unique"), [(5, 3)])
    orphans_df = warehouse.published("quality.fact_orphans")
    assert_same_rows(
        orphans_df.select("order_number", "customer_id", "product_number"),
        [("no customer", None, "S"), ("no product", 12, None), ("null", 12, None)],
    )


def test_rejected_load_preserves_existing_rows_and_resume_skips_loaded_tables(
    warehouse, tmp_path
):
    tables = [CUSTOMERS, LOCATIONS, DEMOGRAPHICS]
    write_locations(tmp_path, "loc_a101.csv", good=1, broken=0)
    load_bronze(LoadRun.start(warehouse), str(tmp_path), tables=[LOCATIONS])
    write_locations(tmp_path, "loc_a101.csv", good=5, broken=3)
    (tmp_path / "cust_info.csv").write_text("header\n1,K1,,,,,\n")

    with pytest.raises(LoadRejectedError, match="loc_a101.csv has 3 rejected lines"):
        load_bronze(
            LoadRun.start(warehouse), str(tmp_path), max_errors=2, tables=tables
        )
    assert get_audit_statuses(warehouse) == ["loaded", "failed", "skipped"]
    assert warehouse.published(LOCATIONS.bronze).count() == 1

    (tmp_path / "cust_info.csv").write_text("header\n")
    restarted = reopen(warehouse)
    load_bronze(LoadRun.resume(restarted), str(tmp_path), max_errors=3, tables=tables)

    assert get_audit_statuses(restarted, attempt=2) == ["kept", "loaded", "loaded"]
    table_names = [CUSTOMERS.bronze, LOCATIONS.bronze, LOCATIONS.quarantine]
    assert [restarted.published(name).count() for name in table_names] == [1, 5, 3]
    load_summaries_df = restarted.published(AUDIT_TABLE).filter(
        "step IS NULL AND seconds > 0"
    )
    assert_same_rows(
        load_summaries_df.selectExpr("attempt", "status", "error IS NOT NULL"),
        [(1, "loaded", False), (1, "failed", True), (2, "loaded", False)],
    )


def test_silver_load_stops_at_unreadable_table_and_preserves_its_rows(
    spark, warehouse, tmp_path
):
    tables = [CUSTOMERS, PRODUCTS, SALES]
    first_load_time = datetime(2026, 1, 1, 3, 30)
    extract = Extract(
        spark,
        write_extract(
            tmp_path / "extract", generate_edge_case_tables(2, sales_lines=20)
        ),
    )
    attach_extract(warehouse, extract)
    load_silver(LoadRun.start(warehouse), AS_OF, tables, loaded_at=first_load_time)
    (tmp_path / "extract" / "crm_prd_info.parquet" / "3.parquet").write_text(
        "not Parquet"
    )

    with pytest.raises(LoadFailed, match="silver.crm_prd_info"):
        load_silver(LoadRun.start(warehouse), AS_OF, tables)

    assert get_audit_statuses(warehouse) == ["loaded", "failed", "skipped"]
    load_times_df = (
        warehouse.published(PRODUCTS.silver).select("dwh_create_date").distinct()
    )
    assert_same_rows(load_times_df, [(first_load_time,)])


def test_staged_table_is_not_published_when_preceding_step_fails(spark, warehouse):
    staged_event = Event()

    def fail_first_step():
        assert staged_event.wait(timeout=120)
        raise OSError("disk full")

    def stage_second_table():
        staged = warehouse.stage("silver.second", spark.range(1))
        staged_event.set()
        return StepResult({"silver.second": staged})

    with pytest.raises(LoadFailed, match="silver.first: disk full"):
        LoadRun.start(warehouse).load(
            "silver", {"first": fail_first_step, "second": stage_second_table}
        )

    assert get_audit_statuses(warehouse) == ["failed", "skipped"]
    assert "silver.second" not in warehouse.latest().tables


def test_refresh_reports_row_counts_and_totals_for_every_object(
    spark, odd_dir, archived_dir
):
    report_df = loads.refresh_warehouse(spark, odd_dir)

    totals_sql = "SELECT sum(raw.sls_sales), sum(sls_sales) FROM result"
    [(raw_total, cleansed_total)] = collect_rows(
        run_sql_definition(archived_dir, "sales_with_raw", totals_sql)
    )
    expected = [
        ("gold", name, "loaded", row_count, total)
        for name, row_count, _, _, total in collect_rows(
            run_sql_definition(archived_dir, "publish_gold")
        )
    ]
    for _, name, _, rows_read, rows_written, _ in collect_rows(
        run_sql_definition(archived_dir, "load_silver")
    ):
        is_sales = name == SALES.table
        expected.append(
            ("bronze", name, "loaded", rows_read, raw_total if is_sales else None)
        )
        expected.append(
            (
                "silver",
                name,
                "loaded",
                rows_written,
                cleansed_total if is_sales else None,
            )
        )
    assert_same_rows(report_df, expected)


def test_bronze_failure_skips_remaining_refresh_steps_until_resumed(
    warehouse, tmp_path
):
    source_dir = write_csv_feeds(
        tmp_path / "feeds", generate_edge_case_tables(3, sales_lines=50)
    )
    write_locations(tmp_path / "feeds", "loc_a101_late.csv", good=0, broken=11)

    with pytest.raises(LoadRejectedError):
        refresh(warehouse, source_dir, AS_OF)
    statuses_df = inventory.build_refresh_report(warehouse).selectExpr(
        "status", "row_count IS NULL"
    )
    expected = [("loaded", False)] * 3 + [("failed", True)] + [("skipped", True)] * 13
    assert_same_rows(statuses_df, expected)

    resume_refresh(warehouse, max_errors=11)
    statuses_df = inventory.build_refresh_report(warehouse).selectExpr(
        "status", "row_count > 0"
    )
    assert_same_rows(statuses_df, [("kept", True)] * 3 + [("loaded", True)] * 14)
    for summary_table in (suites.SILVER_SUMMARY, suites.GOLD_SUMMARY):
        persisted_checks_df = warehouse.published(summary_table).filter(
            "check_name <> 'fact_extra_rows'"
        )
        for check in persisted_checks_df.collect():
            assert (
                warehouse.published(f"quality.{check.check_name}").count()
                == check.findings
            )


def test_readers_see_previous_snapshot_until_stopped_refresh_completes(
    spark, odd_dir, archived_dir
):
    old_totals, new_totals = (
        collect_rows(run_sql_definition(d, "publish_gold", STAR_TOTALS_SQL))
        for d in (archived_dir, odd_dir)
    )
    totals_by_phase = {
        "before": old_totals,
        "stopped": old_totals,
        "restarted": new_totals,
    }

    assert_same_rows(
        loads.refresh_after_stop(spark, odd_dir),
        [(phase, *row) for phase, totals in totals_by_phase.items() for row in totals],
    )


def test_resumed_gold_build_reads_silver_snapshot_from_first_attempt(
    spark, warehouse, odd_dir
):
    with pytest.raises(LoadStopped):
        refresh_from_extract(
            warehouse, Extract(spark, odd_dir), AS_OF, False, stop_before=FACT
        )
    assert warehouse.catalog.objects("gold") == {}
    warehouse.replace(SALES.silver, warehouse.read(SALES.silver).limit(1))

    restarted = reopen(warehouse)
    resume_refresh(restarted)

    for name in GOLD_OBJECTS:
        assert_same_rows(
            restarted.published(f"gold.{name}"), run_sql_definition(odd_dir, name)
        )


def test_dimension_cannot_be_rebuilt_without_dependent_fact_table(built):
    with pytest.raises(ValueError, match="fact_sales"):
        publish_gold(LoadRun.start(built), AS_OF, ["dim_customers"])


def test_inventories_match_published_tables_and_views(built):
    published_dfs = {
        (layer, name): built.published(f"{layer}.{name}")
        for layer, names in inventory.REFRESHED_OBJECTS.items()
        for name in names
    }
    expected_tables, expected_columns = [], []
    for (layer, name), df in published_dfs.items():
        arrow_table = df.toArrow()
        table_type = "VIEW" if layer == "gold" else "BASE TABLE"
        expected_tables.append(
            (layer, name, table_type, arrow_table.num_columns, len(arrow_table))
        )
        expected_columns += [
            (
                layer,
                name,
                column,
                position,
                sql_type,
                True,
                len(arrow_table),
                arrow_table[column].null_count,
            )
            for position, (column, sql_type) in enumerate(df.dtypes, start=1)
        ]

    assert len(expected_tables) == 17
    assert_same_rows(inventory.table_inventory(built), expected_tables)
    assert_same_rows(inventory.column_inventory(built), expected_columns)


def test_inventories_report_zero_counts_for_empty_objects(spark, empty_dir):
    assert_same_rows(
        loads.table_inventory(spark, empty_dir).select("row_count"), [(0,)] * 17
    )
    counts_df = loads.column_inventory(spark, empty_dir).select(
        "row_count", "null_count"
    )
    assert_same_rows(counts_df, [(0, 0)] * 133)
