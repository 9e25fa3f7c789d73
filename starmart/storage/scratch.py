"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmart.storage.files import HadoopFileSystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the application's scratch directory, which is deleted on exit."""
    return f"{_get_current_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit. They must not be read afterwards."""
    with HadoopFileSystem(spark).short_lived_folder(
        _get_current_scratch_dir(spark)
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute()`` and delete its intermediate tables."""
    path = new_scratch_path(spark)
    with discarding_intermediates(spark):
        return _write_and_read_back(compute(), path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_current_scratch_dir(spark: SparkSession) -> str:
    application_id = spark.sparkContext.applicationId
    return _scoped_scratch_dir.get() or _get_application_dir(
        application_id, get_shared_dir(spark)
    )


@cache
def _get_application_dir(application_id: str, parent: str) -> str:
    fs = HadoopFileSystem(SparkSession.active())
    return fs.make_temporary_folder(parent, f"starmart-{application_id}-")
