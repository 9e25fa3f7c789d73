from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from starmart.concurrency import run_concurrently
from starmart.storage.merge import stage_in_parts, stage_merge, stage_upsert
from starmart.storage.scratch import (
    discarding_intermediates,
    materialize,
    materialize_result,
    get_shared_dir,
)
from starmart.storage.table import Table
from starmart.storage.warehouse import StaleChange
from tests.support import assert_same_rows, reopen, collect_rows, table


def make_numbers_df(spark, *values):
    return table(spark, "n int", zip(values))


@pytest.mark.parametrize("name", ["silver.numbers", "gold.numbers"])
def test_replace_overwrites_table_and_preserves_existing_reader_snapshot(
    spark, warehouse, name
):
    warehouse.replace(name, make_numbers_df(spark, 1, 2))
    old_snapshot = warehouse.read(name)
    assert_same_rows(warehouse.published(name), [(1,), (2,)])

    warehouse.replace(name, make_numbers_df(spark, 3))

    assert_same_rows(spark.sql(f"SELECT n FROM {warehouse.prefix}{name}"), [(3,)])
    assert_same_rows(reopen(warehouse).published(name), [(3,)])
    assert_same_rows(old_snapshot, [(1,), (2,)])


def test_failed_write_preserves_existing_data(spark, warehouse):
    warehouse.replace("silver.numbers", make_numbers_df(spark, 1))
    failing_df = spark.range(8).select(
        when(col("id") > 5, raise_error("boom")).otherwise(2)
    )

    with pytest.raises(PySparkException, match="boom"):
        warehouse.replace("silver.numbers", failing_df.toDF("n"))

    assert_same_rows(warehouse.published("silver.numbers"), [(1,)])


def test_multi_table_gold_publish_is_atomic_for_sql_readers(
    spark, warehouse, monkeypatch
):
    names = ["gold.first", "gold.second", "gold.third"]
    warehouse.publish(
        {name: warehouse.stage(name, make_numbers_df(spark, 1)) for name in names}
    )
    staged = {name: warehouse.stage(name, make_numbers_df(spark, 2)) for name in names}
    original_sql, observed_states = spark.sql, []

    def sql_spy(statement):
        result = original_sql(statement)
        observed_states.append(
            tuple(warehouse.published(name).first().n for name in names)
        )
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    warehouse.publish(staged)

    assert set(observed_states) == {(1, 1, 1), (2, 2, 2)}


def test_replace_can_change_schema_and_partitioning(spark, warehouse):
    name = "silver.numbers"
    warehouse.define({name: Table({"n": "int"})})
    assert warehouse.published(name).isEmpty()

    warehouse.replace(
        name, table(spark, "s string, _note int", [("a", 1), ("b", 2)]), part_by="s"
    )
    assert_same_rows(warehouse.published(name), [("a",), ("b",)])
    assert warehouse.catalog.objects("silver") == {"numbers": "VIEW"}

    warehouse.replace(name, make_numbers_df(spark, 5))
    warehouse.define({name: Table({"n": "int"})})
    assert_same_rows(warehouse.published(name), [(5,)])
    assert warehouse.catalog.objects("silver") == {"numbers": "BASE TABLE"}


def test_append_rejects_schema_mismatch(spark, warehouse):
    warehouse.replace("silver.numbers", make_numbers_df(spark, 1))
    with pytest.raises(ValueError, match="cannot append"):
        warehouse.stage_append("silver.numbers", table(spark, "n string", [("1",)]))


def test_table_not_owned_by_warehouse_is_never_dropped(spark, warehouse):
    warehouse.catalog.create_layer("silver")
    make_numbers_df(spark, 42).write.saveAsTable(f"{warehouse.prefix}silver.theirs")

    with pytest.raises(ValueError, match="belongs to someone else"):
        warehouse.define({"silver.theirs": Table({"n": "int"})})

    assert_same_rows(warehouse.published("silver.theirs"), [(42,)])


def test_reader_sees_data_published_by_another_process(spark, warehouse):
    reader = reopen(warehouse)
    warehouse.replace("gold.numbers", make_numbers_df(spark, 1))
    assert_same_rows(reader.read("gold.numbers"), [(1,)])


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    name, schema = "silver.pairs", "k int, v string"
    existing_rows = [(key, "old") for key in [*range(100), None, None]]
    before = stage_in_parts(
        warehouse, name, table(spark, schema, existing_rows), "pmod(xxhash64(k), 16)"
    )
    warehouse.publish({name: before})
    changes = [(3, "new"), (3, "twin"), (None, "new"), (1000, "new")]

    after = stage_merge(warehouse, name, table(spark, schema, changes), "k")

    assert_same_rows(
        after.scan(spark), [r for r in existing_rows if r[0] not in (3, None)] + changes
    )
    assert 1 <= len(after.parts_changed_since(before)) <= 3


@pytest.mark.parametrize("name", ["silver.pairs", "gold.pairs"])
def test_reads_return_rows_from_latest_upsert_per_key(spark, warehouse, name):
    schema = "k int, v string"
    warehouse.replace(
        name, table(spark, schema, [(key, "old") for key in (1, 2, 3, 3, None)])
    )

    def upsert(rows, deleted_keys):
        changes = table(spark, schema, rows)
        keys = table(spark, "k int", zip(deleted_keys))
        warehouse.publish({name: stage_upsert(warehouse, name, changes, "k", keys)})

    upsert([(3, "a"), (3, "b"), (None, "a")], deleted_keys=[2, 3])
    upsert([(None, "c"), (9, "c")], deleted_keys=[])

    expected = [(1, "old"), (3, "a"), (3, "b"), (None, "c"), (9, "c")]
    for read in (warehouse.read, warehouse.published, reopen(warehouse).published):
        assert_same_rows(read(name), expected)


def test_upsert_is_atomic_for_sql_readers(spark, warehouse, monkeypatch):
    name, schema = "gold.pairs", "k int, v string"
    warehouse.replace(name, table(spark, schema, [(1, "old")]))
    staged = stage_upsert(warehouse, name, table(spark, schema, [(1, "new")]), "k")
    original_sql, observed_states = spark.sql, set()

    def sql_spy(statement):
        result = original_sql(statement)
        observed_states.add(tuple(collect_rows(warehouse.published(name))))
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    warehouse.publish({name: staged})

    assert observed_states == {((1, "old"),), ((1, "new"),)}


def test_publish_from_stale_base_conflicts_only_if_same_table_changed(spark, warehouse):
    name = "live.numbers"
    warehouse.replace(name, make_numbers_df(spark, 1))
    base = warehouse.latest()
    first, second = (
        warehouse.stage_append(name, make_numbers_df(spark, value)) for value in (2, 3)
    )
    warehouse.replace("live.other", make_numbers_df(spark, 0))
    reopen(warehouse).publish({name: first}, base=base)

    with pytest.raises(StaleChange, match=name):
        warehouse.publish({name: second}, base=base)

    assert_same_rows(warehouse.published(name), [(1,), (2,)])


def test_intermediate_tables_are_written_to_shared_dir(spark):
    [file] = materialize(make_numbers_df(spark, 1)).inputFiles()
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    assert Path(file.removeprefix("file:")).is_relative_to(shared_dir)


def is_on_disk(rows):
    [file] = rows.inputFiles()
    return Path(file.removeprefix("file:")).exists()


def test_materialize_result_cleans_up_its_intermediates_across_threads(spark):
    existing_df = materialize(make_numbers_df(spark, 1))
    intermediates = []

    def compute():
        intermediates.append(materialize(make_numbers_df(spark, 2)))
        intermediates.extend(
            run_concurrently(spark, [lambda: materialize(make_numbers_df(spark, 3))])
        )
        return existing_df.union(intermediates[0]).union(intermediates[1])

    assert_same_rows(materialize_result(spark, compute), [(1,), (2,), (3,)])
    assert is_on_disk(existing_df) and not any(map(is_on_disk, intermediates))


def test_failed_scope_cleans_up_only_its_own_intermediates(spark):
    with discarding_intermediates(spark):
        outer = materialize(make_numbers_df(spark, 1))
        with pytest.raises(OSError), discarding_intermediates(spark):
            inner = materialize(make_numbers_df(spark, 2))
            raise OSError("disk full")
        assert is_on_disk(outer) and not is_on_disk(inner)
    assert not is_on_disk(outer) and is_on_disk(materialize(make_numbers_df(spark, 3)))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=sc, conf=conf)

    assert (
        get_shared_dir(make_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
