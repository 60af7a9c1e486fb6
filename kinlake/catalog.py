"""Registry of predefined queries by name. Each takes a Spark session and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "silver",
    "gold",
    "analytics",
    "records",
    "governance",
    "graph",
    "streaming",
    "models",
)

Query = Callable[..., DataFrame]


def discover_queries(area: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = import_module(f"kinlake.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in discover_queries(area).items()
    }
