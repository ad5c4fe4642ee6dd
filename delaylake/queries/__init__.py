"""Predefined queries that run the jobs on a folder of Parquet extracts.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use their own scratch database, so they are safe to run on any data. Where the result can be
specified exactly, the accompanying ``<QUERY>_SQL`` constant holds the equivalent DuckDB SQL, and
the tests assert that the two results match.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the query functions in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_args = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_args
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = function
    return dict(sorted(queries.items()))
