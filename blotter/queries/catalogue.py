"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.queries import (
    descriptive,
    end_to_end,
    estimates,
    evaluation,
    exports,
    modelling,
    preparation,
    streams,
    upkeep,
)

_MODULES = (
    end_to_end,
    exports,
    upkeep,
    preparation,
    descriptive,
    modelling,
    evaluation,
    estimates,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
