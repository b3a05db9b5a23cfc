"""Named queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Those that save something also take ``output_dir``; without it they use scratch space, which lasts as long as the
application.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfrank.plans import (
    categories,
    exploration,
    model_runs,
    preparation,
    rankings,
    reports,
    sentiment,
    streams,
    updates,
)

_MODULES = (
    preparation,
    sentiment,
    categories,
    rankings,
    reports,
    exploration,
    model_runs,
    updates,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """All queries by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
