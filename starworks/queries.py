"""Query discovery: every public function defined in the listed modules is a query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starworks.mining import queries as mining
from starworks.models import queries as models
from starworks.quality import queries as quality
from starworks.replays import bronze, dimensions, facts, silver, streams
from starworks.reports import queries as reports

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    bronze,
    silver,
    dimensions,
    facts,
    streams,
    quality,
    reports,
    mining,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every query by name. Each takes a session and a folder of feed exports."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
