"""Compaction for tables that accumulate small files from streaming and incremental loads."""

from collections import Counter
from dataclasses import replace

from starmart.storage.merge import rebalance_by_partition
from starmart.storage.warehouse import Warehouse

SMALL_FOLDER_BYTES = 2**30


def compact(
    warehouse: Warehouse, name: str, small_bytes: int = SMALL_FOLDER_BYTES
) -> int:
    """Compact each partition's small folders into one and return the number of folders rewritten.

    Large folders are skipped unless the table has had upserts. In that case, folders of any size
    are compacted so that readers no longer have to filter out superseded rows.
    """
    base_release = warehouse.latest()
    table = warehouse.table(name, base_release)
    candidates = {
        folder: part
        for folder, part in table.folders.items()
        if table.key or warehouse.files.size(folder) < small_bytes
    }
    folder_counts = Counter(candidates.values())
    to_compact = {
        folder: part for folder, part in candidates.items() if folder_counts[part] > 1
    }
    if to_compact:
        df = replace(table, folders=to_compact).scan(warehouse.spark)
        compacted = warehouse.stage(
            name, rebalance_by_partition(df, table.part_by), table.part_by
        )
        unchanged = {
            folder: part
            for folder, part in table.folders.items()
            if folder not in to_compact
        }
        warehouse.publish(
            {name: compacted.plus(replace(table, folders=unchanged))}, base=base_release
        )
    return len(to_compact)
