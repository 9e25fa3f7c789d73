"""Register warehouse tables in the Spark session catalog.

A single-directory table is registered as an external table, so ``SET LOCATION`` swaps its data in
one statement. That does not work for multi-directory tables, or for the gold layer, whose fact
and dimension tables must change together. Those are registered as views. Their directories are
partitions of a backing table in the ``store`` namespace, and the ``store.published`` view lists
the active partitions. Altering that view swaps all of them atomically.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import SparkSession

from starmart.storage.files import HadoopFileSystem
from starmart.storage.table import Table

ATOMIC_SWAP_LAYER = "gold"
_PUBLISHED = "store.published"
_OWNER = "starmart"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _flatten_name(name: str) -> str:
    return name.replace(".", "_")


def _partition_spec(path: str) -> str:
    return f"PARTITION (_folder = '{_digest(path)}')"


def _needs_view(name: str, table: Table) -> bool:
    is_multi_dir = bool(table.part_by or table.key) or len(table.folders) > 1
    has_internal_columns = table.public_columns != list(table.columns)
    return (
        is_multi_dir or has_internal_columns or name.startswith(f"{ATOMIC_SWAP_LAYER}.")
    )


class Catalog:
    """Keeps the session catalog in sync with a warehouse. Never touches data files."""

    def __init__(self, spark: SparkSession, root: str, prefix: str) -> None:
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._empty_folder = f"{root}/store/empty"
        self._layers: set[str] = set()
        self._definitions: dict[str, str] = {}
        self._shown: dict[str, Table] = {}

    def sql_name(self, name: str) -> str:
        """Return the prefixed SQL identifier for a layer or ``layer.table`` name."""
        return self._prefix + name

    def create_layer(self, layer: str) -> None:
        """Create a layer's namespace if it is missing."""
        if not self._layers:
            HadoopFileSystem(self._spark).make_folder(self._empty_folder)
        if layer not in self._layers:
            path = _quote_literal(f"{self._root}/{layer}")
            self._spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.sql_name(layer)} LOCATION {path}"
            )
            self._layers.add(layer)

    def show(self, tables: Mapping[str, Table]) -> None:
        """Register or update each table in the catalog under its ``layer.table`` name."""
        changed = {
            name: table
            for name, table in tables.items()
            if table != self._shown.get(name)
        }
        views = {
            name: table for name, table in tables.items() if _needs_view(name, table)
        }
        for name, table in changed.items():
            if name in views:
                self._add_folders(name, table)
            else:
                self._point_table(name, table)
        changed_views = changed.keys() & views.keys()
        # A live view must filter out superseded rows before their replacements become visible.
        for name in changed_views & self._shown.keys():
            if views[name].key and _needs_view(name, self._shown[name]):
                self._declare_view(name, views[name])
        if changed_views:
            self._switch(views)
        for name in changed_views:
            self._declare_view(name, views[name])
        self._shown = dict(tables)

    def objects(self, layer: str) -> dict[str, str]:
        """Map each catalog object name in a layer to its type, ``BASE TABLE`` or ``VIEW``."""
        namespace = self.sql_name(layer)
        views = self._spark.sql(f"SHOW VIEWS IN {namespace}").collect()
        view_names = {view.viewName for view in views if not view.isTemporary}
        return {
            entry.tableName: "VIEW" if entry.tableName in view_names else "BASE TABLE"
            for entry in self._spark.sql(f"SHOW TABLES IN {namespace}").collect()
            if not entry.isTemporary
        }

    def _point_table(self, name: str, table: Table) -> None:
        location = (
            f"LOCATION {_quote_literal(next(iter(table.folders), self._empty_folder))}"
        )
        if not self._declare("TABLE", name, f"({table.ddl}) USING parquet", location):
            self._spark.sql(f"ALTER TABLE {self.sql_name(name)} SET {location}")

    def _add_folders(self, name: str, table: Table) -> None:
        store_table = f"store.{_flatten_name(name)}"
        ddl = f"({table.stored_ddl}, _folder string) USING parquet PARTITIONED BY (_folder)"
        created = self._declare(
            "TABLE", store_table, ddl, f"LOCATION {_quote_literal(self._empty_folder)}"
        )
        previous = self._shown.get(name)
        registered = (
            previous.folders
            if previous and _needs_view(name, previous) and not created
            else {}
        )
        specs = " ".join(
            f"{_partition_spec(path)} LOCATION {_quote_literal(path)}"
            for path in table.folders
            if path not in registered
        )
        if specs:
            self._spark.sql(
                f"ALTER TABLE {self.sql_name(store_table)} ADD IF NOT EXISTS {specs}"
            )

    def _switch(self, views: Mapping[str, Table]) -> None:
        select_exprs = [
            f"split('{','.join(map(_digest, table.folders))}', ',') AS {_flatten_name(name)}"
            for name, table in views.items()
        ]
        query = f"AS SELECT {', '.join(select_exprs)}"
        if not self._declare("VIEW", _PUBLISHED, "", query):
            self._spark.sql(f"ALTER VIEW {self.sql_name(_PUBLISHED)} {query}")

    def _declare_view(self, name: str, table: Table) -> None:
        columns = ", ".join(f"`{column}`" for column in table.public_columns)
        store_table = self.sql_name(f"store.{_flatten_name(name)}")
        active_ids = f"(SELECT {_flatten_name(name)} FROM {self.sql_name(_PUBLISHED)})"
        relation = (
            f"(SELECT * FROM {store_table} WHERE array_contains({active_ids}, _folder))"
        )
        query = f"AS SELECT {columns} FROM {table.current_rows(relation)}"
        self._declare("VIEW", name, f"({columns}) /* by {table.key} */", query)

    def _declare(self, object_type: str, name: str, ddl: str, body: str) -> bool:
        """Create a table or view unless it exists with the same DDL. Return True if created.

        The object's comment holds a hash of ``ddl`` and an ownership marker. Objects without the
        marker are never dropped.
        """
        comment = f"{_OWNER} {object_type} {_digest(ddl)}"
        existing_comment = self._definitions.get(name) or self._comment_of(name)
        if existing_comment != comment:
            existing_type = existing_comment and existing_comment.split()[1]
            if existing_type and "TABLE" in (existing_type, object_type):
                self._spark.sql(f"DROP {existing_type} {self.sql_name(name)}")
            command = (
                "CREATE OR REPLACE VIEW" if object_type == "VIEW" else "CREATE TABLE"
            )
            self._spark.sql(
                f"{command} {self.sql_name(name)} {ddl} COMMENT '{comment}' {body}"
            )
        self._definitions[name] = comment
        return existing_comment != comment

    def _comment_of(self, name: str) -> str | None:
        self.create_layer(name.partition(".")[0])
        if not self._spark.catalog.tableExists(self.sql_name(name)):
            return None
        comment = self._spark.catalog.getTable(self.sql_name(name)).description or ""
        if not comment.startswith(f"{_OWNER} "):
            raise ValueError(
                f"{self.sql_name(name)} belongs to someone else; choose a prefix"
            )
        return comment
