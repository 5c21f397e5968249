"""Discover the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windrow.plans import delivery, feed, titles, votes, words

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> list[Query]:
    """Return all public functions in this package with the signature `(spark, data_dir)`."""
    return [
        function
        for module in (words, titles, votes, delivery, feed)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    ]
