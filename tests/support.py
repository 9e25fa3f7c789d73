"""Helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from starmart.queries.definitions import build_sql_definition
from starmart.session import create_small_dataframe
from starmart.storage.files import HadoopFileSystem
from starmart.storage.scratch import new_scratch_path
from starmart.storage.warehouse import Warehouse

# Disable auto-broadcast joins and AQE partition coalescing so small tables are planned like large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_small_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return list(result)


def nulls_first(row: tuple) -> list:
    """Return a sort key matching Spark's nulls-first order, with floats rounded to 7 decimals."""
    return [(v is not None, round(v, 7) if isinstance(v, float) else v) for v in row]


def assert_same_rows(actual, expected, in_order: bool = False) -> None:
    actual, expected = collect_rows(actual), collect_rows(expected)
    if not in_order:
        actual, expected = sorted(actual, key=nulls_first), sorted(
            expected, key=nulls_first
        )
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    assert actual == approx_expected


def run_sql_definition(
    data_dir: str, name: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run the SQL definition of ``name`` on an extract in DuckDB and apply ``query`` to the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return connection.sql(
            f"WITH result AS ({build_sql_definition(name)}) {query}"
        ).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the ``with`` block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_collect_queries(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the ``collect()`` calls made by ``action``, e.g. to fetch a table's size or hot keys."""
    dataframe_cls = type(spark.range(0))
    with patch.object(
        dataframe_cls, "collect", autospec=True, side_effect=dataframe_cls.collect
    ) as mock_collect:
        action()
    return mock_collect.call_count


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of shuffle records written by ``action``."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def list_intermediate_tables(spark: SparkSession) -> set[str]:
    """Return the entry names in this application's subdirectory of the shared scratch directory."""
    return set(
        HadoopFileSystem(spark).children(new_scratch_path(spark).rpartition("/")[0])
    )


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from its root directory with no in-memory state, as a new process would."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.prefix}again_")
