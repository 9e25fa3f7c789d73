"""Metadata for a stored table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from starmart.session import create_small_dataframe

UNPARTITIONED = "whole"
# Row version and tombstone flag columns. Both are null except on rows written by an upsert.
EDITION, IS_CLEARED = "_edition", "_is_cleared"


@dataclass(frozen=True)
class Table:
    """A table stored as a set of immutable Parquet directories.

    Attributes:
        columns: Mapping of column name to SQL type. Columns prefixed with ``_`` are internal and
            hidden from analysts.
        folders: Mapping of directory path to partition value. A partition is the unit that is
            rewritten when any of its rows change.
        part_by: SQL expression for a row's partition value, which must be a non-null number or
            simple string. Numbers sort faster. None for a table that is only ever fully
            overwritten or appended to.
        key: Upsert key column, on which newer rows supersede older ones. None if the table has
            had no upserts.
    """

    columns: Mapping[str, str]
    folders: Mapping[str, str] = field(default_factory=dict)
    part_by: str | None = None
    key: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.columns.items())

    @property
    def stored_ddl(self) -> str:
        return f"{self.ddl}, {EDITION} bigint, {IS_CLEARED} boolean"

    @property
    def public_columns(self) -> list[str]:
        return [name for name in self.columns if not name.startswith("_")]

    @property
    def parts(self) -> set[str]:
        return set(self.folders.values())

    def only(self, partitions: Collection[str]) -> "Table":
        """Return a copy containing only the given partitions."""
        selected = {
            path: value for path, value in self.folders.items() if value in partitions
        }
        return replace(self, folders=selected)

    def without(self, partitions: Collection[str]) -> "Table":
        """Return a copy excluding the given partitions."""
        return self.only(self.parts.difference(partitions))

    def plus(self, other: "Table") -> "Table":
        """Return a copy with ``other`` appended, merging schemas. Missing columns read as null."""
        if any(
            self.columns.get(name, dtype) != dtype
            for name, dtype in other.columns.items()
        ):
            raise ValueError(
                f"cannot append rows of ({other.ddl}) to a table of ({self.ddl})"
            )
        columns = {**self.columns, **other.columns}
        folders = {**self.folders, **other.folders}
        return replace(self, columns=columns, folders=folders)

    def parts_changed_since(self, previous: "Table") -> set[str]:
        """Return the partitions with directories added or removed since ``previous``."""
        return {
            partition
            for _, partition in self.folders.items() ^ previous.folders.items()
        }

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows with its declared schema."""
        if not self.folders:
            return create_small_dataframe(spark, [], self.ddl)
        if self.key is None:
            return spark.read.schema(self.ddl).parquet(*self.folders)
        stored_df = spark.read.schema(self.stored_ddl).parquet(*self.folders)
        current_df = spark.sql(
            f"SELECT * FROM {self.current_rows('{stored}')}", stored=stored_df
        )
        return current_df.drop(EDITION, IS_CLEARED)

    def current_rows(self, relation: str) -> str:
        """Return SQL for ``relation`` with superseded rows and tombstones filtered out."""
        if self.key is None:
            return relation
        return f"""(
            SELECT * FROM {relation}
            ANTI JOIN (
                SELECT {self.key} AS _key, max({EDITION}) AS _newest
                FROM {relation} WHERE {EDITION} IS NOT NULL GROUP BY ALL
            ) ON {self.key} <=> _key AND coalesce({EDITION}, 0) < _newest
            WHERE {IS_CLEARED} IS NULL
        )"""
