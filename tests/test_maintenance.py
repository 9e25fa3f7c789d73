import pytest

from starmart.jobs.maintenance import compact
from starmart.storage.merge import stage_upsert
from starmart.storage.warehouse import StaleChange
from tests.support import assert_same_rows, reopen, table

TABLE_NAME = "live.numbers"


def make_numbers_df(spark, values):
    return table(spark, "n int", zip(values)).coalesce(1)


def append(warehouse, values):
    warehouse.publish(
        {
            TABLE_NAME: warehouse.stage_append(
                TABLE_NAME, make_numbers_df(warehouse.spark, values)
            )
        }
    )


@pytest.mark.parametrize("part_by, parts", [(None, 1), ("n % 2", 2)])
def test_compaction_merges_small_folders_and_skips_large_ones(
    spark, warehouse, part_by, parts
):
    warehouse.replace(TABLE_NAME, make_numbers_df(spark, range(20_000)), part_by)
    large_folders = warehouse.table(TABLE_NAME).folders
    for _ in range(3):
        append(warehouse, [1, 2])

    assert compact(warehouse, TABLE_NAME, small_bytes=10_000) == 3 * parts

    folders = warehouse.table(TABLE_NAME).folders
    assert len(folders) == 2 * parts
    assert large_folders.items() <= folders.items()
    assert_same_rows(
        warehouse.published(TABLE_NAME), zip([*range(20_000), *[1, 2] * 3])
    )
    assert compact(warehouse, TABLE_NAME, small_bytes=10_000) == 0


def test_compaction_materializes_upserts_into_unkeyed_table(spark, warehouse):
    append(warehouse, [1, 2, 2, 3])
    upserted = stage_upsert(
        warehouse,
        TABLE_NAME,
        make_numbers_df(spark, [2]),
        "n",
        cleared=make_numbers_df(spark, [3]),
    )
    warehouse.publish({TABLE_NAME: upserted})

    assert compact(warehouse, TABLE_NAME, small_bytes=0) == 2

    assert warehouse.table(TABLE_NAME).key is None
    assert_same_rows(warehouse.published(TABLE_NAME), [(1,), (2,)])


def test_concurrent_append_aborts_compaction_without_data_loss(
    spark, warehouse, monkeypatch
):
    for value in (1, 2):
        append(warehouse, [value])
    original_stage = warehouse.stage

    def stage_with_concurrent_append(*args):
        append(reopen(warehouse), [3])
        return original_stage(*args)

    monkeypatch.setattr(warehouse, "stage", stage_with_concurrent_append)
    with pytest.raises(StaleChange):
        compact(warehouse, TABLE_NAME)

    assert_same_rows(warehouse.published(TABLE_NAME), [(1,), (2,), (3,)])
