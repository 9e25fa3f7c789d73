"""Incremental merges and upserts that avoid rewriting a whole table.

Sales changes cluster in recent months, so ``stage_merge`` rewrites only the affected partitions
(copy-on-write). Customer and product changes are spread across the table, so ``stage_upsert``
appends them and readers select the latest version of each key (merge-on-read).
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial, reduce
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmart.concurrency import run_concurrently
from starmart.operators.joins import semi_join_keys, anti_join_keys
from starmart.storage.table import EDITION, IS_CLEARED, Table
from starmart.storage.warehouse import Warehouse

# Tasks sort rows by partition before writing. Capping the input size keeps the sort from spilling.
REWRITTEN_BYTES_PER_CORE = 16 * 2**20


def partition_by_month(column: str) -> str:
    """Return a ``yyyymm`` partition expression for a date column. Null dates map to 0."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def rebalance_by_partition(rows: DataFrame, part_by: str | None) -> DataFrame:
    """Rebalance rows by partition to avoid small files. Spark splits oversized partitions."""
    if part_by is None:
        return rows.hint("rebalance")
    return (
        rows.withColumn("_part", expr(part_by)).hint("rebalance", "_part").drop("_part")
    )


def get_partition_values(rows: DataFrame, part_by: str) -> Collection[str]:
    """Return the distinct partition values in ``rows`` as strings."""
    return {
        str(partition)
        for [partition] in rows.select(expr(part_by)).distinct().collect()
    }


def stage_in_parts(
    warehouse: Warehouse, name: str, rows: DataFrame, part_by: str
) -> Table:
    """Stage a full, partitioned table so that later merges can rewrite individual partitions."""
    return warehouse.stage(name, rebalance_by_partition(rows, part_by), part_by)


def stage_merge(warehouse: Warehouse, name: str, rows: DataFrame, key: str) -> Table:
    """Stage a merge in which ``rows`` replace all existing rows with the same key.

    Only partitions that contain a matching key are rewritten. Key matching is null-safe. ``rows``
    is evaluated multiple times, so materialize or cache it first.
    """
    target = warehouse.table(name)
    keys_df = rows.select(key)
    if target.part_by is None:
        raise ValueError(f"{name} is not stored in parts")
    matched_partitions = get_partition_values(
        semi_join_keys(target.scan(warehouse.spark), key, keys_df), target.part_by
    )
    if not matched_partitions and rows.isEmpty():
        return target
    return stage_rewrite(
        warehouse,
        name,
        matched_partitions,
        lambda df: anti_join_keys(df, key, keys_df),
        rows,
    )


def stage_rewrite(
    warehouse: Warehouse,
    name: str,
    partitions: Collection[str],
    filter_existing: Callable[[DataFrame], DataFrame],
    new_df: DataFrame,
) -> Table:
    """Stage a rewrite that applies ``filter_existing`` to ``partitions`` and appends ``new_df``.

    Existing rows are already grouped by partition, so only the new rows are shuffled.
    """
    target = warehouse.table(name)
    bytes_per_batch = (
        REWRITTEN_BYTES_PER_CORE * warehouse.spark.sparkContext.defaultParallelism
    )
    batches, total_bytes = defaultdict(dict), 0
    for path, partition in sorted(
        target.only(partitions).folders.items(), key=itemgetter(1)
    ):
        batches[total_bytes // bytes_per_batch][path] = partition
        total_bytes += warehouse.files.size(path)

    def rewrite_batch(batch: dict[str, str]) -> Table:
        retained_df = filter_existing(
            replace(target, folders=batch).scan(warehouse.spark)
        )
        return warehouse.stage(name, retained_df, target.part_by)

    writes = [partial(rewrite_batch, batch) for batch in batches.values()]
    writes.append(partial(stage_in_parts, warehouse, name, new_df, target.part_by))
    return reduce(
        Table.plus,
        run_concurrently(warehouse.spark, writes),
        target.without(partitions),
    )


def stage_upsert(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    key: str,
    cleared: DataFrame | None = None,
) -> Table:
    """Stage a merge-on-read upsert, creating the table if it does not exist.

    Like ``stage_merge``, but appends ``rows`` without rewriting existing data. Keys in ``cleared``
    get tombstones, which delete their existing rows even if ``rows`` has no replacement.
    """
    release = warehouse.latest()
    columns = dict(rows.dtypes)
    target = release.tables.get(name, Table(columns))
    if target.key not in (None, key):
        raise ValueError(f"{name} has had upserts by {target.key}, not by {key}")
    if cleared is not None:
        tombstones_df = cleared.withColumn(IS_CLEARED, lit(True))
        rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
    version = lit(release.number + 1).cast("bigint")
    staged, row_count = warehouse.stage_counted(
        name, rebalance_by_partition(rows.withColumn(EDITION, version), None)
    )
    return (
        replace(target, key=key).plus(replace(staged, columns=columns))
        if row_count
        else target
    )
