"""Named queries: every job and report as a function of a session and a folder of input tables.

Queries that write data also take an ``output`` folder, which defaults to a scratch folder that
exists for the lifetime of the application. Each module has a ``<module>_sql`` counterpart with
reference queries in DuckDB SQL; the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.queries import feed, insights, models, quality, reports, streams, warehouse


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (feed, warehouse, reports, quality, insights, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_query(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a named query's docstring."""
    return inspect.getdoc(query).partition("\n")[0]


def writes_output(query: Callable[..., DataFrame]) -> bool:
    """Return whether a named query writes data, as indicated by an ``output`` parameter."""
    return "output" in inspect.signature(query).parameters
