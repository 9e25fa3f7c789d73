"""Build the star schema and its reports from silver, and publish them atomically."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.jobs.runs import LoadRun, StepResult
from starmart.operators.sizes import (
    estimate_size,
    max_partition_bytes,
    min_shuffle_partitions,
)
from starmart.plans import gold
from starmart.plans.reports import report_customers, report_products
from starmart.plans.silver import LayerReader
from starmart.plans.star import DerivedStar, Star, StoredStar
from starmart.sources import feeds
from starmart.storage.merge import partition_by_month, rebalance_by_partition
from starmart.storage.scratch import discarding_intermediates
from starmart.storage.table import Table
from starmart.storage.warehouse import Release, Warehouse

DIMENSIONS = ("dim_customers", "dim_products")
STAR_OBJECTS = (*DIMENSIONS, "fact_sales")
REPORTS: dict[str, Callable[[Star, date], DataFrame]] = {
    "report_customers": report_customers,
    "report_products": report_products,
}
GOLD_OBJECTS = (*STAR_OBJECTS, *REPORTS)
# Each group depends on the preceding groups.
BUILD_ORDER = (DIMENSIONS, ("fact_sales",), tuple(REPORTS))

FACT = "gold.fact_sales"
# Partition by month so that date filters can skip files. Rows with a null key get their own
# partition, so late-arriving customers or products can be backfilled without rewriting the rest.
UNMATCHED_PARTITION = "-1"
FACT_PARTITION_EXPR = f"if(customer_key IS NULL OR product_key IS NULL, {UNMATCHED_PARTITION}, {partition_by_month('order_date')})"
# Each task sorts its rows by month or by key. This much on-disk input sorts without spilling.
SALES_BYTES_PER_TASK = 32 * 2**20
# Size estimates for joined sales can be arbitrarily large. Only session config can exceed this cap.
MAX_SHUFFLE_PARTITIONS = 1000
EMPTY_FACT = Table(
    {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": "bigint",
        "_product_number": "string",
        "_customer_id": "bigint",
    },
    part_by=FACT_PARTITION_EXPR,
)

# Release metadata keys: the reports' as-of date and the last surrogate key assigned per dimension.
REPORT_DAY, LAST_KEYS = "report_day", "last_keys"


def publish_gold(
    run: LoadRun, as_of: date, objects: Sequence[str] = GOLD_OBJECTS
) -> None:
    """Build the gold objects from a single silver snapshot and publish them atomically.

    Surrogate keys differ between builds, so readers see the previous objects until all new ones
    are complete. A resumed run reads the same silver snapshot as its first attempt.
    """
    warehouse = run.warehouse
    snapshot = warehouse.release(
        run.settings.setdefault("silver_release", warehouse.latest().number)
    )
    with discarding_intermediates(warehouse.spark):
        publish_gold_from(
            run, lambda feed: warehouse.read(feed.silver, snapshot), as_of, objects
        )


def publish_gold_from(
    run: LoadRun,
    silver: LayerReader,
    as_of: date,
    objects: Sequence[str] = GOLD_OBJECTS,
) -> None:
    """Like ``publish_gold``, but read from any silver source, which must not change during the run.

    ``objects`` may only omit objects that are not yet in the warehouse. The fact table depends on
    both dimensions, and the reports depend on the fact table.
    """
    warehouse = run.warehouse
    omitted = [f"gold.{name}" for name in GOLD_OBJECTS if name not in objects]
    if stale := [name for name in omitted if name in warehouse.latest().tables]:
        raise ValueError(
            f"{', '.join(stale)} would be left with the keys of an earlier build"
        )

    spark, conf_stack = warehouse.spark, ExitStack()

    def read_staged(name: str) -> DataFrame:
        return run.held_back(f"gold.{name}")

    def stage_fact() -> tuple[Table, int]:
        sales = silver(feeds.SALES)
        num_tasks = min(
            estimate_size(sales) // SALES_BYTES_PER_TASK + 1, MAX_SHUFFLE_PARTITIONS
        )
        # The reports shuffle the same rows, so keep this setting until the build ends.
        conf_stack.enter_context(min_shuffle_partitions(spark, num_tasks))
        with max_partition_bytes(spark, SALES_BYTES_PER_TASK):
            fact_df = build_stored_fact(sales, *map(read_staged, DIMENSIONS))
            # Write a large fact table without repartitioning; rebalance a small one to avoid tiny files.
            df = (
                fact_df
                if num_tasks > 1
                else rebalance_by_partition(fact_df, FACT_PARTITION_EXPR)
            )
            return warehouse.stage_counted(FACT, df, FACT_PARTITION_EXPR)

    def stage_object(name: str) -> tuple[Table, int]:
        if name in DIMENSIONS:
            df = getattr(DerivedStar(spark, silver), name)
        elif name in REPORTS:
            df = REPORTS[name](StoredStar(*map(read_staged, STAR_OBJECTS)), as_of)
        else:
            return stage_fact()
        return warehouse.stage_counted(f"gold.{name}", df)

    def build(name: str) -> StepResult:
        table, rows_written = stage_object(name)
        return StepResult({f"gold.{name}": table}, {"rows_written": rows_written})

    step_groups = [
        {name: partial(build, name) for name in group if name in objects}
        for group in BUILD_ORDER
    ]
    metadata = {REPORT_DAY: as_of.isoformat(), LAST_KEYS: {}}
    with conf_stack:
        run.load("gold", *step_groups, together=True, notes=metadata)


def build_stored_fact(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build fact rows for storage, keeping the natural key wherever a surrogate key is missing."""
    columns = [*gold.FACT_COLUMNS, *gold.SURROGATE_KEYS]
    fact_df = gold.fact_sales(
        sales, customers, products, columns, clear_matched_keys=True
    )
    unmatched_keys = (col(key).alias(f"_{key}") for key in gold.SURROGATE_KEYS)
    return fact_df.select(*gold.FACT_COLUMNS, *unmatched_keys)


def join_published_dimensions(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Join silver sales to the currently published dimensions using ``build_stored_fact``."""
    release = warehouse.latest()
    return build_stored_fact(
        sales, *(warehouse.read(f"gold.{name}", release) for name in DIMENSIONS)
    )


def published_star(warehouse: Warehouse, release: Release | None = None) -> StoredStar:
    """Return the star schema at a release (default: latest). Later releases do not affect it."""
    release = release or warehouse.latest()
    return StoredStar(
        *(warehouse.read(f"gold.{name}", release) for name in STAR_OBJECTS)
    )
