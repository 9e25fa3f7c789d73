"""The command line: one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs import inventory, maintenance, refresh, reports, star_updates, suites
from starmart.jobs.bronze import MAX_ERRORS
from starmart.jobs.deliveries import merge_delivery
from starmart.jobs.gold import publish_gold, published_star
from starmart.jobs.restatement import restate_monthly_sales
from starmart.jobs.runs import LoadFailed, LoadRun, LoadStopped
from starmart.queries.registry import get_all_queries
from starmart.session import build_session
from starmart.sources.csv_files import stream_lines
from starmart.sources.extract import DELTA_TABLES, Extract
from starmart.sources.feeds import CUSTOMERS, SALES
from starmart.storage.warehouse import StaleChange, Warehouse
from starmart.streaming import customers, sales
from starmart.streaming.sink import run_available_now

Options = argparse.Namespace

# The streaming jobs that read a typed table, and the feed that each reads.
TABLE_STREAMS = {
    "fact": (sales.extend_fact, SALES),
    "monthly-sales": (sales.track_monthly_sales, SALES),
    "sales-quality": (sales.monitor_sales_quality, SALES),
    "latest-customers": (customers.track_latest_customers, CUSTOMERS),
    "customer-segments": (customers.track_customer_segments, SALES),
}
FILE_STREAM = "sales-files"


class ChecksFailed(Exception):
    """A strict quality run has findings."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if a load did not finish or a strict check failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except (LoadFailed, LoadStopped, StaleChange, ChecksFailed) as problem:
        print(f"starmart: {problem}", file=sys.stderr)
        return 1
    return 0


def _refresh(options: Options) -> None:
    """rebuild all three layers from the feeds, and check them"""
    warehouse = _build_warehouse(options)
    as_of = options.as_of
    stop = options.stop_before
    if options.parquet:
        extract = Extract(warehouse.spark, options.source)
        refresh.refresh_from_extract(warehouse, extract, as_of, stop_before=stop)
    else:
        refresh.refresh(
            warehouse,
            options.source,
            as_of,
            options.max_errors,
            options.line_end,
            stop_before=stop,
        )
    _show(inventory.build_refresh_report(warehouse), options)


def _resume(options: Options) -> None:
    """finish a refresh that failed or was stopped"""
    warehouse = _build_warehouse(options)
    changes = {} if options.max_errors is None else {"max_errors": options.max_errors}
    refresh.resume_refresh(warehouse, **changes)
    _show(inventory.build_refresh_report(warehouse), options)


def _apply(options: Options) -> None:
    """carry each of the CRM's later deliveries through silver and gold, and check the star"""
    warehouse = _build_warehouse(options)
    for delivery in (
        Extract(warehouse.spark, options.source).deliveries_by_day().values()
    ):
        star_updates.apply_delivery(warehouse, delivery, options.as_of)
    _show(suites.check_gold(warehouse), options)


def _merge(options: Options) -> None:
    """merge the CRM's later deliveries into silver, and restate the monthly summary"""
    warehouse = _build_warehouse(options)
    extract = Extract(warehouse.spark, options.source)
    for feed, table in DELTA_TABLES.items():
        if warehouse.files.exists(extract.path(table)):
            merge_delivery(warehouse, feed, extract.deliveries(feed))
    _show(restate_monthly_sales(warehouse).orderBy("order_month"), options)


def _backfill(options: Options) -> None:
    """add merged customers to the published star, keeping all existing keys"""
    _show(
        star_updates.backfill_late_customers(_build_warehouse(options), options.as_of),
        options,
    )


def _merge_fact(options: Options) -> None:
    """carry the merged sales deliveries into the published star, keeping all existing keys"""
    warehouse = _build_warehouse(options)
    delivered = Extract(warehouse.spark, options.source).deliveries(SALES)
    star_updates.update_star(
        warehouse, options.as_of, dimensions=[], delivered_sales=delivered
    )
    _show(inventory.compute_gold_totals(warehouse), options)


def _publish(options: Options) -> None:
    """rebuild the star and the reports from the current silver layer"""
    warehouse = _build_warehouse(options)
    publish_gold(LoadRun.start(warehouse), options.as_of)
    _show(inventory.compute_gold_totals(warehouse), options)


def _reports(options: Options) -> None:
    """compute both reports anew from the published star"""
    warehouse = _build_warehouse(options)
    reports.refresh_reports(warehouse, options.as_of)
    _show(inventory.compute_gold_totals(warehouse), options)


def _check(options: Options) -> None:
    """run the silver and gold quality suites, and store their findings"""
    warehouse = _build_warehouse(options)
    failed = []
    for summary in (
        suites.check_silver(warehouse, options.as_of),
        suites.check_gold(warehouse),
    ):
        _show(summary, options)
        failed += [
            check.check_name for check in summary.filter("status = 'failed'").collect()
        ]
    if failed and options.strict:
        raise ChecksFailed(f"checks with findings: {', '.join(failed)}")


def _analyse(options: Options) -> None:
    """run the exploration and analytics suites on the published star, and store the results"""
    warehouse = _build_warehouse(options)
    _show(
        suites.run_analyses(published_star(warehouse), warehouse, options.as_of),
        options,
    )


def _inventory(options: Options) -> None:
    """list the warehouse's tables and views, or their columns"""
    describe = (
        inventory.column_inventory if options.columns else inventory.table_inventory
    )
    _show(describe(_build_warehouse(options)), options)


def _sql(options: Options) -> None:
    """run a Spark SQL statement on the warehouse's published names"""
    _show(_build_warehouse(options).spark.sql(options.statement), options)


def _stream(options: Options) -> None:
    """feed newly arrived files to a streaming job"""
    warehouse = _build_warehouse(options)
    batching = (
        {"maxBytesPerTrigger": str(options.batch_bytes)} if options.batch_bytes else {}
    )
    if options.job == FILE_STREAM:
        lines = stream_lines(
            warehouse.spark, options.source, SALES, options.line_end, batching
        )
        writer = sales.ingest_sales_files(lines, warehouse)
    else:
        job, feed = TABLE_STREAMS[options.job]
        writer = job(
            Extract(warehouse.spark, options.source).stream(feed, batching), warehouse
        )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _compact(options: Options) -> None:
    """rewrite the parts of tables that streams, deliveries and audits have added to"""
    warehouse = _build_warehouse(options)
    for name in warehouse.latest().tables:
        if folders := maintenance.compact(warehouse, name):
            print(f"{name}: {folders} folders rewritten")


def _query(options: Options) -> None:
    """run a ready-made query on a folder of Parquet tables"""
    result = get_all_queries()[options.name](_build_session(options), options.source)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _queries(options: Options) -> None:
    """list the ready-made queries"""
    for name, query in get_all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _build_session(options: Options) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in options.conf))


def _build_warehouse(options: Options) -> Warehouse:
    return Warehouse(_build_session(options), options.target, options.prefix)


def _show(rows: DataFrame, options: Options) -> None:
    rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    spark, target, source, as_of, crlf = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    spark.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, key=value"
    )
    spark.add_argument(
        "--rows", type=int, default=200, help="how many result rows to print"
    )
    target.add_argument("--target", required=True, help="the warehouse's root folder")
    target.add_argument("--prefix", default="", help="put before the layers' SQL names")
    source.add_argument("--source", required=True, help="the folder to read from")
    as_of.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day for ages and recency, yyyy-mm-dd (default: today)",
    )
    crlf.add_argument(
        "--crlf",
        action="store_const",
        dest="line_end",
        const="\r\n",
        default="\n",
        help="the CSV files have Windows line ends",
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="A sales warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Options], None], *shared) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_").replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    option = add(_refresh, source, target, as_of, crlf, spark).add_argument
    option(
        "--max-errors",
        type=int,
        default=MAX_ERRORS,
        help="rejected lines allowed per file",
    )
    option(
        "--parquet",
        action="store_true",
        help="the source holds typed tables, not CSV files",
    )
    option(
        "--stop-before", metavar="LAYER.TABLE", help="leave the rest for a later resume"
    )

    option = add(_resume, target, spark).add_argument
    option("--max-errors", type=int, help="a new limit on rejected lines per file")

    add(_apply, source, target, as_of, spark)
    add(_merge, source, target, spark)
    add(_backfill, target, as_of, spark)
    add(_merge_fact, source, target, as_of, spark)
    add(_publish, target, as_of, spark)
    add(_reports, target, as_of, spark)

    option = add(_check, target, as_of, spark).add_argument
    option(
        "--strict", action="store_true", help="exit with 1 if any check has findings"
    )

    add(_analyse, target, as_of, spark)
    add(_inventory, target, spark).add_argument("--columns", action="store_true")
    add(_sql, target, spark).add_argument("statement")

    option = add(_stream, source, target, crlf, spark).add_argument
    option("job", choices=[FILE_STREAM, *TABLE_STREAMS])
    option("--batch-bytes", type=int, help="roughly how much input one batch takes")
    option(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )

    add(_compact, target, spark)

    option = add(_query, source, spark).add_argument
    option("name", choices=get_all_queries(), metavar="name")
    option("--output", help="write the result as Parquet to this new folder")

    add(_queries)
    return parser
