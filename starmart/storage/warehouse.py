"""A warehouse of Parquet tables with staged writes and atomic publishing.

Spark's overwrite mode deletes a table's data before writing and cannot update two tables
atomically. Instead, each write goes to a new directory, and a small numbered release manifest
lists the directories that make up each table. A failed job leaves the latest release intact, and
running queries can still read their files.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from starmart.storage.catalog import Catalog
from starmart.storage.files import HadoopFileSystem
from starmart.storage.table import UNPARTITIONED, Table

_PARTITION_COLUMN = "part"
_PARQUET_OPTIONS = {
    # Superseded directories are retained for their readers, so a high compression ratio pays off.
    "compression": "zstd",
    # A row group is the smallest unit that a task can read.
    "parquet.block.size": 16 * 2**20,
    # Fits dates and codes. Keys overflow any dictionary, and are slow to write until Parquet
    # falls back to plain encoding.
    "parquet.dictionary.page.size": 64 * 2**10,
}


@dataclass(frozen=True)
class Release:
    """A consistent warehouse snapshot: its tables, and the state (``notes``) jobs resume from."""

    number: int = 0
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


class StaleChange(Exception):
    """Raised when a table was republished while a change to it was being staged. Retry the job."""


class Warehouse:
    """Manages the tables under one root directory, each named ``layer.table``.

    Opening a warehouse registers its tables in the session catalog, with ``prefix`` prepended to
    their names. Any number of processes may read it. Writes use optimistic concurrency control:
    if two processes modify the same table concurrently, the later one fails without data loss.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.prefix = prefix
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)
        self.catalog = Catalog(spark, self.root, prefix)
        self._lock = threading.RLock()
        names = self.files.children(f"{self.root}/_releases")
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._adopt(self.release(max(versions, default=0)))

    def release(self, version: int) -> Release:
        """Load a release by version number. Version 0 is the empty warehouse."""
        if version == 0:
            return Release()
        manifest = json.loads(self.files.read_text(self._release_path(version)))
        tables = {name: Table(**entry) for name, entry in manifest["tables"].items()}
        return Release(version, tables, manifest["notes"])

    def latest(self) -> Release:
        """Return the latest release, first checking for any published by other processes."""
        with self._lock:
            version = self._latest.number
            while self.files.exists(self._release_path(version + 1)):
                version += 1
            if version != self._latest.number:
                self._adopt(self.release(version))
            return self._latest

    def table(self, name: str, release: Release | None = None) -> Table:
        """Return a table's metadata as of ``release``, which defaults to the latest."""
        tables = (release or self.latest()).tables
        if name not in tables:
            raise LookupError(f"{name} has not been published in {self.root}")
        return tables[name]

    def read(self, name: str, release: Release | None = None) -> DataFrame:
        """Read a table snapshot, including internal columns. Later releases do not affect it."""
        return self.table(name, release).scan(self.spark)

    def published(self, name: str) -> DataFrame:
        """Read a table through the session catalog, as analysts see it."""
        return self.spark.table(self.catalog.sql_name(name))

    def stage(self, name: str, df: DataFrame, part_by: str | None = None) -> Table:
        """Write ``df`` to new directories, invisible until the returned table is published."""
        output_dir = f"{self.root}/{name.replace('.', '/')}/{uuid.uuid4().hex}"
        if part_by is None:
            df.write.options(**_PARQUET_OPTIONS).parquet(output_dir)
            return Table(dict(df.dtypes), {output_dir: UNPARTITIONED})
        output_df = df.withColumn(_PARTITION_COLUMN, expr(part_by))
        output_df.write.options(**_PARQUET_OPTIONS).parquet(
            output_dir, partitionBy=_PARTITION_COLUMN
        )
        partition_dirs = {
            f"{output_dir}/{child}": child.removeprefix(f"{_PARTITION_COLUMN}=")
            for child in self.files.children(output_dir)
            if child.startswith(f"{_PARTITION_COLUMN}=")
        }
        return Table(dict(df.dtypes), partition_dirs, part_by)

    def stage_counted(
        self, name: str, df: DataFrame, part_by: str | None = None
    ) -> tuple[Table, int]:
        """Stage ``df`` and return the table along with the row count observed during the write."""
        observation = Observation()
        table = self.stage(
            name, df.observe(observation, count("*").alias("rows")), part_by
        )
        return table, observation.get["rows"]

    def stage_append(
        self, name: str, df: DataFrame, drop_partitions: Collection[str] = ()
    ) -> Table:
        """Stage an append of ``df``, first removing any existing data in ``drop_partitions``.

        If the table does not exist, it is created from ``df``.
        """
        target = self.latest().tables.get(name, Table(dict(df.dtypes)))
        return target.without(drop_partitions).plus(
            self.stage(name, df, target.part_by)
        )

    def publish(
        self,
        tables: Mapping[str, Table] | None = None,
        notes: Mapping[str, Any] | None = None,
        base: Release | None = None,
    ) -> None:
        """Atomically replace the given tables and notes in a new release.

        A job that depends on existing rows should pass the release it started from as ``base``.
        Raises ``StaleChange`` if any of ``tables`` has changed since that release.
        """
        with self._lock:
            latest = self.latest()
            for name in tables or {}:
                if base and base.tables.get(name) != latest.tables.get(name):
                    raise StaleChange(f"{name} has changed since release {base.number}")
            release = Release(
                latest.number + 1,
                {**latest.tables, **(tables or {})},
                {**latest.notes, **(notes or {})},
            )
            self.files.create_text(
                self._release_path(release.number), json.dumps(asdict(release))
            )
            self._adopt(release)

    def replace(self, name: str, df: DataFrame, part_by: str | None = None) -> None:
        """Overwrite a table atomically. If the write fails, the existing data is preserved."""
        self.publish({name: self.stage(name, df, part_by)})

    def define(self, tables: Mapping[str, Table]) -> None:
        """Create any of the given tables that do not exist yet."""
        with self._lock:
            existing = self.latest().tables
            missing = {
                name: table for name, table in tables.items() if name not in existing
            }
            if missing:
                self.publish(missing)

    def _release_path(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"

    def _adopt(self, release: Release) -> None:
        self._latest = release
        self.catalog.show(release.tables)
