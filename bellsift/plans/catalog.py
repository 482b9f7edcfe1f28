"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bellsift.plans import (
    exchange,
    grids,
    jobs,
    messages,
    pages,
    sheets,
    streams,
    studies,
    trades,
)

QUERY_MODULES = (
    pages,
    trades,
    exchange,
    grids,
    messages,
    sheets,
    jobs,
    studies,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
