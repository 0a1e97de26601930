"""Registry of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkloom.queries import (
    comparisons,
    estimates,
    files,
    learning,
    matrices,
    ranking,
    reports,
    scores,
    streams,
    structure,
    timelines,
    variants,
    vectors,
)

_MODULES = (
    files,
    vectors,
    matrices,
    ranking,
    variants,
    reports,
    scores,
    structure,
    comparisons,
    timelines,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
