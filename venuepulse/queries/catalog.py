"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from venuepulse.queries import (
    dashboard,
    ingest,
    live,
    market,
    people,
    predictions,
    publishing,
    storage,
    trace,
    upkeep,
    weeks,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    weeks,
    publishing,
    dashboard,
    upkeep,
    market,
    people,
    predictions,
    live,
    storage,
    trace,
)


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for module in _MODULES
    for name, query in _discover_queries(module).items()
}


def format_query_guide() -> str:
    """Format each query's name and docstring as help text, grouped by module."""
    sections = [
        [
            module.__doc__,
            *(
                f"  {name}: {query.__doc__}"
                for name, query in _discover_queries(module).items()
            ),
        ]
        for module in _MODULES
    ]
    return "\n\n".join("\n".join(lines) for lines in sections)
