"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerhouse.plans import (
    aggregates,
    balances,
    columns,
    dimensions,
    estimates,
    fraud,
    learning,
    loading,
    network,
    quality,
    relational,
    streams,
    upkeep,
    windows,
)

MODULES = (
    loading,
    upkeep,
    quality,
    dimensions,
    balances,
    fraud,
    network,
    learning,
    streams,
    relational,
    aggregates,
    windows,
    columns,
    estimates,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def writes_tables(name: str) -> bool:
    """Return whether a query writes tables, as indicated by a ``work_dir`` parameter."""
    return "work_dir" in inspect.signature(QUERIES[name]).parameters
