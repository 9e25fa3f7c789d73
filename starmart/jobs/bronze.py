"""Ingest the feeds into the bronze layer, applying column types but no other transformations."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, desc

from starmart.jobs.runs import LoadRejectedError, LoadRun, StepResult
from starmart.sources import feeds
from starmart.sources.csv_files import REJECT_COLUMNS, parse_lines, read_lines
from starmart.sources.extract import Extract
from starmart.sources.feeds import Feed
from starmart.storage.table import UNPARTITIONED, Table
from starmart.storage.warehouse import Warehouse

MAX_ERRORS = 10
LOAD_ORDER = (
    feeds.CUSTOMERS,
    feeds.PRODUCTS,
    feeds.SALES,
    feeds.LOCATIONS,
    feeds.DEMOGRAPHICS,
    feeds.CATEGORIES,
)


def create_bronze_tables(
    warehouse: Warehouse, tables: Sequence[Feed] = LOAD_ORDER
) -> None:
    """Create empty, typed bronze tables if they do not exist."""
    warehouse.define({feed.bronze: Table(feed.columns) for feed in tables})


def load_bronze(
    run: LoadRun,
    source_dir: str,
    max_errors: int | None = MAX_ERRORS,
    tables: Sequence[Feed] = LOAD_ORDER,
    line_end: str = "\n",
) -> None:
    """Overwrite the bronze tables from the CSV files under ``source_dir``.

    Lines that do not match their schema overwrite ``quarantine.<table>``. If any file has more
    than ``max_errors`` rejected lines, the load fails at that table.
    """
    line_reader = partial(
        read_lines, run.warehouse.spark, source_dir, line_end=line_end
    )
    load_lines(run, line_reader, max_errors, tables)


def load_lines(
    run: LoadRun,
    line_reader: Callable[[Feed], DataFrame],
    max_errors: int | None = MAX_ERRORS,
    tables: Sequence[Feed] = LOAD_ORDER,
) -> None:
    """Like ``load_bronze``, but read lines from any source, such as an archive."""
    create_bronze_tables(run.warehouse, tables)

    def load_feed(feed: Feed) -> StepResult:
        return _stage_feed(run.warehouse, feed, line_reader(feed), max_errors)

    run.load("bronze", {feed.table: partial(load_feed, feed) for feed in tables})


def attach_extract(
    warehouse: Warehouse, extract: Extract, tables: Sequence[Feed] = LOAD_ORDER
) -> None:
    """Register an extract's typed tables as the bronze layer in place, without copying data."""
    paths = {
        feed: warehouse.files.absolute(extract.path(feed.table)) for feed in tables
    }
    warehouse.publish(
        {
            feed.bronze: Table(feed.columns, {paths[feed]: UNPARTITIONED})
            for feed in tables
        }
    )


def stage_parsed(
    warehouse: Warehouse, name: str, parsed_df: DataFrame
) -> tuple[Table, Table]:
    """Stage parsed lines as two tables, accepted and rejected, in a single pass."""
    staged = warehouse.stage(name, parsed_df, part_by="if(reason IS NULL, 0, 1)")

    def select_partition(partition: str, columns: Sequence[str]) -> Table:
        folders = dict.fromkeys(staged.only([partition]).folders, UNPARTITIONED)
        return Table({column: staged.columns[column] for column in columns}, folders)

    data_columns = [column for column in staged.columns if column not in REJECT_COLUMNS]
    return select_partition("0", data_columns), select_partition("1", REJECT_COLUMNS)


def _stage_feed(
    warehouse: Warehouse, feed: Feed, lines_df: DataFrame, max_errors: int | None
) -> StepResult:
    observation = Observation()
    parsed_df = parse_lines(lines_df, feed).observe(
        observation,
        count("*").alias("rows_read"),
        count("reason").alias("rows_rejected"),
    )
    accepted, rejected = stage_parsed(warehouse, feed.bronze, parsed_df)

    counts = observation.get
    if max_errors is not None and counts["rows_rejected"] > max_errors:
        file_errors_df = rejected.scan(warehouse.spark).groupBy("file_name").count()
        file_name, error_count = file_errors_df.orderBy(
            desc("count"), "file_name"
        ).first()
        if error_count > max_errors:
            raise LoadRejectedError(
                f"{file_name} has {error_count} rejected lines, and the limit is {max_errors}",
                StepResult({feed.quarantine: rejected}, counts),
            )
    counts["rows_written"] = counts["rows_read"] - counts["rows_rejected"]
    return StepResult({feed.bronze: accepted, feed.quarantine: rejected}, counts)
