"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platterwatch.plans import (
    fleet,
    heat,
    ingest,
    quality,
    rankings,
    reliability,
    results,
    temperature,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query packages, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            temperature,
            rankings,
            results,
            quality,
            heat,
            fleet,
            reliability,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
