"""Cleanse bronze tables and load them into the silver layer."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from starmart.jobs.runs import LoadRun, StepResult
from starmart.plans import silver
from starmart.sources.feeds import FEEDS, Feed
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse


def create_silver_tables(warehouse: Warehouse, feeds: Sequence[Feed] = FEEDS) -> None:
    """Create empty, typed silver tables if they do not exist."""
    warehouse.define(
        {feed.silver: Table(silver.get_silver_schema(feed)) for feed in feeds}
    )


def load_silver(
    run: LoadRun,
    as_of: date,
    feeds: Sequence[Feed] = FEEDS,
    loaded_at: datetime | None = None,
) -> None:
    """Overwrite each silver table with its cleansed bronze rows, adding a load timestamp."""
    warehouse = run.warehouse
    create_silver_tables(warehouse, feeds)

    def load_feed(feed: Feed) -> StepResult:
        bronze_df = warehouse.read(feed.bronze)
        silver_df = silver.with_load_time(
            silver.cleanse(feed, bronze_df, as_of), loaded_at
        )
        table, rows_written = warehouse.stage_counted(feed.silver, silver_df)
        # A Parquet count reads no columns, so it is faster than counting rows with observe().
        counts = {"rows_read": bronze_df.count(), "rows_written": rows_written}
        return StepResult({feed.silver: table}, counts)

    run.load("silver", {feed.table: partial(load_feed, feed) for feed in feeds})
