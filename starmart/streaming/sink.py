"""Exactly-once publishing of streaming micro-batches to the warehouse."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starmart.storage.merge import stage_upsert
from starmart.storage.scratch import discarding_intermediates
from starmart.storage.table import Table
from starmart.storage.warehouse import Warehouse


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    stage_batch: Callable[[DataFrame], Mapping[str, Table]],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Stage each micro-batch with ``stage_batch`` and publish its tables and id in one release.

    On restart, Spark replays the last uncommitted batch, and the stored id shows whether it was
    already published. The checkpoint is stored alongside the tables, under ``stream_name``.
    """
    last_batch_key = f"stream {stream_name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        base_release = warehouse.latest()
        if batch_id <= base_release.notes.get(last_batch_key, -1):
            # A replayed batch must still be evaluated so that Spark's state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            with discarding_intermediates(warehouse.spark):
                warehouse.publish(
                    stage_batch(batch_df), {last_batch_key: batch_id}, base_release
                )

    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{stream_name}")
    )


def upsert_batches(
    updates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    key: str,
    select_rows: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a table, applying ``select_rows`` to each batch first."""
    warehouse.define({table_name: Table(dict(updates.dtypes))})

    def stage_batch(batch_df: DataFrame) -> dict[str, Table]:
        return {
            table_name: stage_upsert(warehouse, table_name, select_rows(batch_df), key)
        }

    return publish_batches(
        updates, warehouse, table_name, stage_batch, output_mode="update"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
