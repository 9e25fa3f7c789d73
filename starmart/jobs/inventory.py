"""Profile a built warehouse through the SQL catalog names that its consumers query."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from starmart.jobs.gold import GOLD_OBJECTS
from starmart.jobs.runs import get_last_audit, get_last_progress
from starmart.operators.summaries import labelled, union_all
from starmart.plans.profiling import column_profile, control_totals, table_size
from starmart.session import create_small_dataframe
from starmart.sources.feeds import FEEDS
from starmart.storage.warehouse import Warehouse

_FEED_TABLES = tuple(feed.table for feed in FEEDS)
REFRESHED_OBJECTS = {
    "bronze": _FEED_TABLES,
    "silver": _FEED_TABLES,
    "gold": GOLD_OBJECTS,
}
LAYERS = tuple(REFRESHED_OBJECTS)


def table_inventory(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """List every catalog table and view in ``layers`` with its column and row counts."""
    return _profile_all(warehouse, layers, table_size)


def column_inventory(warehouse: Warehouse, layers: Sequence[str] = LAYERS) -> DataFrame:
    """List every column in ``layers`` with its position, type, nullability and null count."""
    return _profile_all(warehouse, layers, column_profile).drop("object_type")


def compute_gold_totals(
    warehouse: Warehouse,
    objects: Sequence[str] = GOLD_OBJECTS,
    count_keys: bool = False,
) -> DataFrame:
    """Compute control totals for published gold objects."""
    return union_all(
        labelled(
            control_totals(warehouse.published(f"gold.{name}"), count_keys),
            object_name=name,
        )
        for name in objects
    )


def build_refresh_report(warehouse: Warehouse) -> DataFrame:
    """Report each object's status in the last refresh, with control totals if it was published."""
    grouped_audit = get_last_audit(warehouse).groupBy("layer", "table_name")
    statuses = {
        f"{layer}.{name}": status
        for layer, name, status in grouped_audit.agg(
            max_by("status", "attempt")
        ).collect()
    }
    progress = get_last_progress(warehouse)
    published = progress.finished.keys() - progress.held_back.keys()
    null_totals = create_small_dataframe(
        warehouse.spark, [{}], "row_count bigint, sales_total bigint"
    )

    def build_row(layer: str, table: str) -> DataFrame:
        name = f"{layer}.{table}"
        totals = (
            control_totals(warehouse.published(name))
            if name in published
            else null_totals
        )
        status = statuses.get(name, "skipped")
        return labelled(totals, layer=layer, object_name=table, status=status)

    return union_all(
        build_row(layer, table)
        for layer in LAYERS
        for table in REFRESHED_OBJECTS[layer]
    )


def _profile_all(
    warehouse: Warehouse,
    layers: Sequence[str],
    profile_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        labelled(
            profile_fn(warehouse.published(f"{layer}.{name}")),
            layer=layer,
            object_name=name,
            object_type=object_type,
        )
        for layer in layers
        for name, object_type in warehouse.catalog.objects(layer).items()
    )
