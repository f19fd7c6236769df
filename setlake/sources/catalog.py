"""Register directories of data files as external tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from setlake.errors import AlreadyExistsError


class CatalogEntry:
    """The external table ``name``, which always points to a subdirectory of ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str, file_format: str):
        self.spark = spark
        self.name = name
        self._location = location
        self._file_format = file_format
        self._folder: str | None = None

    def check_is_ours(self) -> None:
        """Raise ``AlreadyExistsError`` if a table with this name is registered outside ``location``."""
        if self._folder is None and self.spark.catalog.tableExists(self.name):
            details = {
                row[0]: row[1]
                for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
            }
            if not details.get("Location", "").startswith(f"{self._location}/"):
                raise AlreadyExistsError(
                    f"the catalog has another table named {self.name}"
                )
            self._folder = details["Location"]

    def point_at(
        self,
        folder: str,
        schema: StructType | None = None,
        partition_cols: Sequence[str] = (),
    ) -> None:
        """Create, relocate or refresh the table to read from ``folder``. New tables infer ``schema`` if it is omitted.

        ``partition_cols`` come last in the schema and map to Hive-style directories such as ``day=2025-01-02``.
        """
        self.check_is_ours()
        if (
            self._folder
            and schema
            and schema.simpleString()
            != self.spark.table(self.name).schema.simpleString()
        ):
            # Dropping an external table removes only its metadata and preserves the data files.
            self.spark.sql(f"DROP TABLE {self.name}")
            self._folder = None

        if self._folder is None:
            self._create(folder, schema, partition_cols)
        elif self._folder != folder:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :folder", {"folder": folder}
            )
        else:
            self.spark.catalog.refreshTable(self.name)
        if partition_cols:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self._folder = folder

    def _create(
        self, folder: str, schema: StructType | None, partition_cols: Sequence[str]
    ) -> None:
        if not partition_cols:
            options = {"recursiveFileLookup": "true", "mergeSchema": "true"}
            self.spark.catalog.createTable(
                self.name, folder, self._file_format, schema, **options
            )
            return
        columns_ddl = (
            schema or self.spark.read.load(folder, self._file_format).schema
        ).toDDL()
        self.spark.sql(
            f"CREATE TABLE {self.name} ({columns_ddl}) USING {self._file_format}"
            f" PARTITIONED BY ({', '.join(partition_cols)}) LOCATION :folder",
            {"folder": folder},
        )
