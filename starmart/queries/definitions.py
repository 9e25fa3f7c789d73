"""Reference SQL definitions that the tests use to verify query results.

Each file in ``sql/`` is one DuckDB ``SELECT`` over an extract's tables, written for clarity rather
than scale. A file can reference another file as a table. The syntax ``silver_sales(a := b)``
inlines that file's SQL with source table ``a`` replaced by ``b``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_TABLE_OVERRIDE = re.compile(r"(\w+)\((\w+) := (\w+)\)")


@cache
def statements() -> dict[str, str]:
    """Load the SQL statements, keyed by file stem, with table overrides expanded."""
    sql_files = (files(__package__) / "sql").iterdir()
    raw_sql = {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }

    def expand_override(match: re.Match[str]) -> str:
        name, original, replacement = match.groups()
        return (
            "(\n"
            + raw_sql[name].replace(f"FROM {original}", f"FROM {replacement}")
            + ")"
        )

    return {
        name: _TABLE_OVERRIDE.sub(expand_override, sql) for name, sql in raw_sql.items()
    }


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    sql_by_name = statements()
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        table = pending.pop()
        dependencies[table] = [
            ref for ref in _TABLE_NAME.findall(sql_by_name[table]) if ref in sql_by_name
        ]
        pending.extend(ref for ref in dependencies[table] if ref not in dependencies)
    ctes = (
        f"{table} AS (\n{sql_by_name[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM {name}"
