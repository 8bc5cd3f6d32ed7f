"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewtide.plans import (
    deliveries,
    history,
    learning,
    live,
    messaging,
    reviews,
    statistics,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query packages, keyed by name."""
    return {
        name: function
        for package in (
            statistics,
            reviews,
            messaging,
            tables,
            live,
            deliveries,
            history,
            learning,
        )
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }
