"""Test that streaming jobs match batch results across micro-batches and pre- and post-publish crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from starmart.jobs.gold import FACT, published_star
from starmart.plans import quality
from starmart.plans.silver import LOAD_TIME_COLUMN
from starmart.queries import inputs
from starmart.sources.csv_files import stream_lines
from starmart.sources.extract import Extract
from starmart.sources.feeds import CUSTOMERS, SALES
from starmart.storage.scratch import materialize
from starmart.streaming import customers, sales
from starmart.streaming.sink import run_available_now, publish_batches
from tests.support import assert_same_rows, run_sql_definition, reopen, collect_rows

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


def run_with_crashes(warehouse, job):
    """Crash the job before it publishes the second batch, then just after, then run to completion."""
    for crash_after_publishing in (False, True):
        faulty_warehouse = reopen(warehouse)
        faulty_warehouse.publish = inject_crash_at_second_batch(
            faulty_warehouse.publish, crash_after_publishing
        )
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_available_now(job(faulty_warehouse))
    for _ in range(2):
        run_available_now(job(warehouse))


def inject_crash_at_second_batch(publish, after_publishing):
    def publish_or_crash(tables, notes=None, base=None):
        is_second_batch = notes is not None and 1 in notes.values()
        if after_publishing or not is_second_batch:
            publish(tables, notes, base)
        if is_second_batch:
            raise OSError("power cut")

    return publish_or_crash


@pytest.mark.parametrize(
    "job, feed, name, definition",
    [
        (sales.track_monthly_sales, SALES, sales.MONTHLY_SALES, "stream_monthly_sales"),
        (
            customers.track_latest_customers,
            CUSTOMERS,
            CUSTOMERS.silver,
            "stream_latest_customers",
        ),
        (
            customers.track_customer_segments,
            SALES,
            customers.CUSTOMER_SEGMENTS,
            "stream_customer_segments",
        ),
    ],
)
def test_aggregates_count_each_row_exactly_once(
    spark, warehouse, odd_dir, job, feed, name, definition
):
    stream = Extract(spark, odd_dir).stream(feed, ONE_FILE_PER_TRIGGER)
    run_with_crashes(warehouse, lambda target: job(stream, target))

    assert_same_rows(
        warehouse.published(name).drop(LOAD_TIME_COLUMN),
        run_sql_definition(odd_dir, definition),
    )


def test_sales_lines_are_appended_to_fact_table_exactly_once(spark, odd_dir):
    warehouse = inputs.create_gold_warehouse(
        spark, odd_dir, ["dim_customers", "dim_products"]
    )
    stream = Extract(spark, odd_dir).stream(SALES, ONE_FILE_PER_TRIGGER)
    run_with_crashes(warehouse, lambda target: sales.extend_fact(stream, target))

    assert_same_rows(
        warehouse.published(FACT), run_sql_definition(odd_dir, "fact_sales")
    )


def test_monthly_sales_keep_one_state_row_per_customer_and_month(
    spark, warehouse, odd_dir
):
    writer = sales.track_monthly_sales(Extract(spark, odd_dir).stream(SALES), warehouse)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()

    expected_count_sql = "SELECT sum(total_customers + 1)::BIGINT FROM result"
    state_row_counts = [
        (state.numRowsTotal,) for state in query.lastProgress.stateOperators
    ]
    assert state_row_counts == collect_rows(
        run_sql_definition(odd_dir, "stream_monthly_sales", expected_count_sql)
    )


def test_micro_batch_cleans_up_intermediate_tables(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    stream = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/numbers")
    scratch_files = []

    def stage_batch(batch_df):
        materialized = materialize(batch_df)
        scratch_files.extend(materialized.inputFiles())
        return {"live.numbers": warehouse.stage_append("live.numbers", materialized)}

    run_available_now(publish_batches(stream, warehouse, "live.numbers", stage_batch))

    assert_same_rows(warehouse.read("live.numbers"), [(0,), (1,), (2,)])
    assert scratch_files and not any(map(warehouse.files.exists, scratch_files))


def test_violation_counts_are_consistent_with_findings(spark, warehouse, odd_dir):
    stream = Extract(spark, odd_dir).stream(SALES, ONE_FILE_PER_TRIGGER)
    run_with_crashes(
        warehouse, lambda target: sales.monitor_sales_quality(stream, target)
    )

    counts = warehouse.published(sales.DAILY_VIOLATIONS)
    assert_same_rows(counts, run_sql_definition(odd_dir, "stream_sales_quality"))
    assert_same_rows(
        warehouse.published(sales.SALES_FINDINGS).groupBy("order_date").count(),
        counts.select("order_date", "bad_lines").filter("bad_lines > 0"),
    )


def test_csv_lines_are_written_to_silver_or_quarantine_exactly_once(
    spark, warehouse, odd_dir
):
    lines = stream_lines(
        spark,
        inputs.restore_csv_files(spark, odd_dir),
        SALES,
        options=ONE_FILE_PER_TRIGGER,
    )
    run_with_crashes(warehouse, lambda target: sales.ingest_sales_files(lines, target))

    timestamped = warehouse.published(SALES.silver).dropna(subset=LOAD_TIME_COLUMN)
    assert_same_rows(
        timestamped.drop(LOAD_TIME_COLUMN),
        run_sql_definition(odd_dir, "stream_sales_files"),
    )
    assert_same_rows(
        warehouse.published(SALES.quarantine),
        run_sql_definition(
            odd_dir, "bronze_rejects", f"FROM result WHERE feed = '{SALES.table}'"
        ),
    )


def test_new_files_are_ingested_on_next_run(spark, warehouse, tmp_path: Path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    for order in ("A", "B"):
        (landing_dir / f"sales_details_{order}.csv").write_text(
            f"header\n{order},P,1,0,0,0,5,1,5\n"
        )
        run_available_now(
            sales.ingest_sales_files(
                stream_lines(spark, str(landing_dir), SALES), warehouse
            )
        )

    assert_same_rows(
        warehouse.published(SALES.silver).select("sls_ord_num"), [("A",), ("B",)]
    )
