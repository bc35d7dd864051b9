"""Catalog of named queries.

Each query takes a SparkSession and a data directory, has defaults for all other parameters, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

# Every public function defined in these modules is a named query.
QUERY_MODULES = (
    "plans.queries",
    "reports.queries",
    "changes.queries",
    "quality.queries",
    "audit.queries",
    "health.queries",
    "streaming.queries",
    "models.queries",
    "synthetic.queries",
    "backoffice.orders",
    "backoffice.customers",
    "backoffice.products",
    "backoffice.upkeep",
)


def discover_queries(
    module_names: Iterable[str] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions defined in the given modules, keyed by name and in module order."""
    modules = [import_module(f"tillworks.{name}") for name in module_names]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
