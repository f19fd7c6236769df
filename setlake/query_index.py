"""Discover the built-in queries and load their reference SQL.

Each package's ``queries`` module contains functions that take a session and an archive folder. Where a
result can be specified exactly, ``sql/<function name>.sql`` in that package computes it in DuckDB
SQL over the archive's tables, independently of the Spark code. The tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "landing", "star", "quality", "reports", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    modules = (import_module(f"setlake.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def load_equivalent_sql(query: Query) -> str | None:
    package = query.__module__.removesuffix(".queries")
    file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return file.read_text(encoding="utf-8") if file.is_file() else None
