"""Discover the built-in queries and run them by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickvol.plans import (
    book,
    boosted,
    evaluation,
    intake,
    linear,
    market,
    streams,
    training_sets,
)
from tickvol.sources import files
from tickvol.sources.writers import write_table

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            book,
            intake,
            training_sets,
            linear,
            boosted,
            evaluation,
            market,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and docstring."""
    return "\n".join(
        f"  {name:<27}{inspect.getdoc(query)}"
        for name, query in sorted(all_queries().items())
    )


def run_query(spark: SparkSession, name: str, folder: str, output: str) -> DataFrame:
    """Run a built-in query on a data directory and write the result as Parquet."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    files.require_absent(spark, output)
    return write_table(queries[name](spark, folder), output)
