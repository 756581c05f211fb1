"""Predefined queries: functions of `(spark, data_dir)` that read a directory of input tables.

Queries that write data use their own subdirectory of `spark.checkpoint.dir`.
Queries expressible in SQL have an equivalent DuckDB statement, `<QUERY_NAME>_SQL`, in the same
module. The library never runs these statements; the tests use them as reference implementations.
"""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickertone.queries import (
    dashboard,
    distillation,
    evaluation,
    examples,
    market,
    monitoring,
    news,
    posts,
    prices,
    scoring,
    trends,
)

_MODULES = (
    news,
    prices,
    posts,
    scoring,
    monitoring,
    dashboard,
    trends,
    market,
    distillation,
    examples,
    evaluation,
)


@dataclass(frozen=True)
class Query:
    """A query function and its reference DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        return inspect.getdoc(self.run).partition("\n")[0]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
