"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tollflow.queries import (
    audits,
    estimates,
    loads,
    reports,
    series,
    streams,
    tables,
    traffic,
    transits,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loads,
        tables,
        transits,
        series,
        reports,
        streams,
        audits,
        traffic,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
