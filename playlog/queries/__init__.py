"""Predefined queries. Each takes ``(spark, folder)``, runs one job on the tables in that folder and
returns its result.

The input folder is never modified. Jobs that write use a new warehouse in the shared scratch folder, so they
can be dry-run against a production snapshot. A module's ``*_sql`` counterpart, if it has one, defines the
equivalent queries in DuckDB SQL, and the tests check that the results match.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "extraction",
    "parsing",
    "play_loads",
    "artist_loads",
    "exports",
    "publishing",
    "listening",
    "audits",
    "tastes",
    "artist_graph",
    "estimates",
    "predictions",
    "streams",
)


def by_name() -> dict[str, Query]:
    """Return all queries (the public functions of the topic modules), keyed by name."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
