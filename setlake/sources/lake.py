"""A data lake: the root directory and catalog database that hold all persisted tables."""

from __future__ import annotations

import atexit
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from setlake.errors import InvalidInputError
from setlake.sources.datasets import Dataset
from setlake.sources.storage import StoragePath, scratch_folder
from setlake.sources.table import Table

LAYERS = ("curated", "history", "cleansed", "quarantine", "audit", "state")


class Lake:
    """Resolves table names and locations for each layer, and creates the database if it does not exist.

    ``curated`` tables are unmodified copies of a feed, ``cleansed`` tables hold the star schema and
    derived data, ``quarantine`` tables hold rejected input rows, ``audit`` tables record job
    activity, and ``state`` tables persist job state between runs.

    ``table_format`` defaults to ``parquet``. A new lake can use any other self-describing Spark file
    format, such as ``orc``. The choice is persisted with the lake.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StoragePath | str,
        database: str = "setlake",
        table_format: str | None = None,
    ):
        for name in filter(None, (database, table_format)):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(f"{name!r} is not a plain name")
        self.spark = spark
        self.folder = StoragePath(spark, folder).qualified()
        self.database = database
        self.table_format = self._settled_format(table_format)
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
            {"path": str(self.folder)},
        )

    @classmethod
    def scratch(cls, spark: SparkSession, table_format: str | None = None) -> Lake:
        """Create an empty, isolated lake that is cleaned up when the application exits."""
        database = f"setlake_{uuid.uuid4().hex}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_database, database)
        return cls(spark, scratch_folder(spark), database, table_format)

    def curated(self, dataset: Dataset) -> Table:
        return self._table(f"curated/{dataset}")

    def curated_history(self, dataset: Dataset) -> Table:
        """Return the table with a feed's full history. ``curated`` holds only the most recently loaded day."""
        return self._table(f"history/{dataset}")

    def cleansed(self, name: str) -> Table:
        return self._table(f"cleansed/{name}")

    def quarantine(self, name: str) -> Table:
        return self._table(f"quarantine/{name}")

    def audit(self, name: str) -> Table:
        return self._table(f"audit/{name}")

    def state(self, name: str) -> Table:
        return self._table(f"state/{name}")

    def tables(self) -> list[Table]:
        """List every table with files in the lake, including those written by other applications."""
        return [
            table
            for layer in LAYERS
            for table in self._tables_below(layer)
            if table.segments()
        ]

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view over the lake's tables, and persist its SQL so other catalogs can recreate it."""
        (self.folder / "views" / f"{name}.sql").write_text(query)
        self._in_database(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def sql(self, query: str) -> DataFrame:
        """Run a query in the lake's database, first registering any tables and views missing from the catalog."""
        for table in self.tables():
            table.read()
        for file_name in (views_dir := self.folder / "views").files():
            # Creating a view fails if its table has no files yet, which must not block other queries.
            with suppress(AnalysisException):
                view_name, view_sql = (
                    file_name.removesuffix(".sql"),
                    (views_dir / file_name).read_text(),
                )
                self._in_database(
                    f"CREATE VIEW IF NOT EXISTS {view_name} AS {view_sql}"
                )
        return self._in_database(query)

    def _settled_format(self, requested_format: str | None) -> str:
        format_file = self.folder / "table_format"
        current_format = format_file.read_text() if format_file.exists() else "parquet"
        if requested_format and requested_format != current_format:
            if any((self.folder / layer).exists() for layer in LAYERS):
                raise InvalidInputError(
                    f"{self.folder} holds {current_format} tables, not {requested_format}"
                )
            format_file.write_text(requested_format)
        return requested_format or current_format

    def _in_database(self, query: str) -> DataFrame:
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _tables_below(self, path: str) -> Iterator[Table]:
        for name in (self.folder / path).folders():
            table = self._table(f"{path}/{name}")
            yield from (
                [table] if table.exists() else self._tables_below(f"{path}/{name}")
            )

    def _table(self, path: str) -> Table:
        """Return the table named after ``path``: ``curated_Catalog_Sets``, or just ``Sets`` in the cleansed layer."""
        if path not in self._tables:
            identifier = re.sub(
                r"\W", "_", path.removeprefix("cleansed/"), flags=re.ASCII
            )
            name = f"{self.database}.{identifier}"
            self._tables[path] = Table(
                self.spark, name, self.folder / path, self.table_format
            )
        return self._tables[path]


def _drop_scratch_database(database: str) -> None:
    """Drop a scratch database so that a persistent catalog does not keep entries for deleted files."""
    if spark := SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
