"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    analytics,
    exploration,
    layers,
    loads,
    quality,
    rules,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (loads, layers, exploration, analytics, quality, streams, rules)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
