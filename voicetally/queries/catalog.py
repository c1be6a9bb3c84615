"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voicetally.queries import (
    aggregates,
    audits,
    crawl,
    dashboard,
    genders,
    loads,
    models,
    pages,
    streams,
    updates,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

# Listed in pipeline order.
MODULES = (
    crawl,
    pages,
    updates,
    loads,
    genders,
    aggregates,
    audits,
    words,
    dashboard,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
