"""Full refresh: load the feeds through bronze, silver and gold, then run data quality checks."""

from datetime import date
from functools import partial

from starmart.concurrency import run_concurrently
from starmart.jobs.bronze import (
    MAX_ERRORS,
    attach_extract,
    create_bronze_tables,
    load_bronze,
)
from starmart.jobs.gold import publish_gold
from starmart.jobs.runs import LoadRun, get_last_progress
from starmart.jobs.silver import create_silver_tables, load_silver
from starmart.jobs.suites import check_gold, check_silver
from starmart.sources.extract import Extract
from starmart.storage.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    source_dir: str,
    as_of: date,
    max_errors: int | None = MAX_ERRORS,
    line_end: str = "\n",
    check: bool = True,
    stop_before: str | None = None,
) -> None:
    """Rebuild the warehouse from the CSV files under ``source_dir``.

    If ``check`` is set, both quality suites run afterwards; their findings are stored but do not
    fail the refresh. Raises ``LoadFailed`` at the first table that cannot be loaded, and
    ``LoadStopped`` on reaching ``stop_before``. In both cases the previous star schema stays
    published, and ``resume_refresh`` can continue the run.
    """
    run = LoadRun.start(
        warehouse,
        stop_before,
        source_dir=warehouse.files.absolute(source_dir),
        as_of=as_of.isoformat(),
        max_errors=max_errors,
        line_end=line_end,
        check=check,
    )
    _complete_refresh(run)


def refresh_from_extract(
    warehouse: Warehouse,
    extract: Extract,
    as_of: date,
    check: bool = True,
    stop_before: str | None = None,
) -> None:
    """Like ``refresh``, but use an extract's typed Parquet tables directly as the bronze layer."""
    attach_extract(warehouse, extract)
    _complete_refresh(
        LoadRun.start(warehouse, stop_before, as_of=as_of.isoformat(), check=check)
    )


def resume_refresh(warehouse: Warehouse, **overrides) -> None:
    """Resume the last refresh from saved state, with optional overrides such as ``max_errors``."""
    if "as_of" not in get_last_progress(warehouse).settings:
        raise LookupError(f"the last load of {warehouse.root} was not a refresh")
    _complete_refresh(LoadRun.resume(warehouse, **overrides))


def _complete_refresh(run: LoadRun) -> None:
    warehouse, settings = run.warehouse, run.settings
    as_of = date.fromisoformat(settings["as_of"])
    create_bronze_tables(warehouse)
    create_silver_tables(warehouse)
    warehouse.catalog.create_layer("gold")
    if "source_dir" in settings:
        source_dir = settings["source_dir"]
        line_end = settings["line_end"]
        load_bronze(run, source_dir, settings["max_errors"], line_end=line_end)
    load_silver(run, as_of)
    publish_gold(run, as_of)
    if settings["check"]:
        suites = [
            partial(check_silver, warehouse, as_of),
            partial(check_gold, warehouse),
        ]
        run_concurrently(warehouse.spark, suites)
