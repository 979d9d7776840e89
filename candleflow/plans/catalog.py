"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candleflow.plans import (
    export,
    feed,
    ingest,
    learning,
    market,
    store,
    streams,
    trading,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (ingest, store, export, streams, feed, market, trading, learning)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
