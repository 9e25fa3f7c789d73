import pytest

from starmart.cli import main
from starmart.session import RECOMMENDED_SETTINGS
from tests.made_up import (
    DELIVERY_DAYS,
    generate_edge_case_tables,
    write_csv_feeds,
    write_extract,
)
from tests.support import assert_same_rows, run_sql_definition, reopen, settings


@pytest.fixture(autouse=True)
def settings_are_restored(spark):
    """Restore the Spark config after each test, since the CLI modifies the shared session."""
    modifiable_keys = filter(spark.conf.isModifiable, RECOMMENDED_SETTINGS)
    with settings(spark, {key: RECOMMENDED_SETTINGS[key] for key in modifiable_keys}):
        yield


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args, status=0):
        target_args = ["--target", warehouse.root, "--prefix", warehouse.prefix]
        assert main([*args, *target_args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_warehouse_lifecycle_end_to_end(run, odd_dir, tmp_path, warehouse):
    feeds_dir = write_csv_feeds(
        tmp_path / "feeds", generate_edge_case_tables(4, sales_lines=200)
    )
    new_customer = (999, "K999", "Ana", None, None, None, None, DELIVERY_DAYS[-1])
    delta_dir = write_extract(tmp_path / "delivery", {"crm_cust_delta": [new_customer]})

    refresh_output = run(
        "refresh", "--source", feeds_dir, "--stop-before", "gold.fact_sales", status=1
    )
    assert "stopped before gold.fact_sales" in refresh_output
    assert "kept" in run("resume")
    assert "fact_orphans" in run("check", "--strict", status=1)
    assert "report_customers" in run("inventory")
    assert "|220 " in run(
        "sql", f"SELECT count(*) FROM {warehouse.prefix}silver.crm_sales_details"
    )

    assert "lines_after" in run("merge", "--source", odd_dir)
    assert "adopted_rows" in run("backfill")
    assert "fact_sales" in run("merge-fact", "--source", odd_dir)
    assert "fact_extra_rows" in run("apply", "--source", delta_dir)
    assert "report_products" in run("reports", "--as-of", "2030-01-01")
    assert "report_products" in run("publish")
    assert "category_share" in run("analyse")
    assert "audit.loads" in run("compact")


def test_stream_processes_all_available_data(run, odd_dir, warehouse):
    run("stream", "customer-segments", "--source", odd_dir, "--batch-bytes", "1")

    segments_df = reopen(warehouse).published("live.customer_segments")
    assert_same_rows(
        segments_df, run_sql_definition(odd_dir, "stream_customer_segments")
    )


def test_sales_file_stream_supports_crlf_line_endings(run, tmp_path, warehouse):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "sales_details.csv").write_bytes(
        b"header\r\nA,P,1,0,0,0,5,1,5\r\n"
    )

    run("stream", "sales-files", "--source", str(tmp_path / "landing"), "--crlf")

    assert_same_rows(
        warehouse.read("silver.crm_sales_details").select("sls_price"), [(5,)]
    )


def test_queries_are_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "revenue_by_category" in capsys.readouterr().out

    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "revenue_by_category",
                "--source",
                odd_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_sql_definition(odd_dir, "revenue_by_category"),
    )
