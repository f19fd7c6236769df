"""Partitioned tables that let a micro-batch read and write only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from setlake.errors import InvalidInputError
from setlake.operators.ranking import deduplicate_by_key
from setlake.session import create_empty_df
from setlake.sources.table import WRITE_ID, Table


class PartitionedTable:
    """A lake table, created if missing and registered in the catalog as partitioned by ``partition_col``.

    The partition column is either part of ``schema`` or derived from ``partition_expr``. It must be a
    low-cardinality date or number, such as a day or bucket. All writes are idempotent, even after a partial
    failure, so Spark can safely retry an uncommitted batch.
    """

    def __init__(
        self,
        table: Table,
        schema: str,
        partition_col: str,
        partition_expr: Column | None = None,
    ):
        self.table = table
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._by = partition_col
        self._partition = (
            col(partition_col) if partition_expr is None else partition_expr
        )
        empty_df = create_empty_df(table.spark, schema).withColumn(
            partition_col, self._partition
        )
        table.declare(
            empty_df.select(
                *empty_df.drop(partition_col).columns, partition_col
            ).schema,
            partition_col,
        )

    def partitions(self) -> set[str]:
        return {name.partition("=")[2] for name in self.table.segments()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        values = {
            row[0]
            for row in df.select(self._partition.cast("string")).distinct().collect()
        }
        if None in values:
            raise InvalidInputError(
                f"rows for {self.table.name} lack the date or key that it is partitioned by"
            )
        return values

    def n_writes(self, partition: str) -> int:
        return len(self.table.entries([f"{self._by}={partition}"]))

    def read_all(self) -> DataFrame:
        """Read the ``schema`` columns from the catalog table, which supports partition pruning."""
        return self.table.read().select(*self.columns)

    def read(self, partitions: Collection[str]) -> DataFrame:
        return self.table.read_segments(
            [f"{self._by}={value}" for value in partitions], self.schema
        )

    def added_by(self, batch_id: int, partitions: Collection[str]) -> DataFrame:
        return self.read(
            [f"{value}/{WRITE_ID}=batch-{batch_id}" for value in partitions]
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        self.table.extend_segments(
            self._with_segment(df), f"{WRITE_ID}=batch-{batch_id}"
        )

    def append_unseen(
        self, df: DataFrame, key: str, batch_id: int, partitions: Collection[str]
    ) -> None:
        """Deduplicate by ``key`` and append rows with new keys. ``partitions`` must cover every row of ``df``."""
        new_df = deduplicate_by_key(df, [key]).join(
            self.read(partitions).select(key), key, "left_anti"
        )
        self.append(new_df, batch_id)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self.table.recover()
        self.table.overwrite_segments(
            self._with_segment(df, f"/{WRITE_ID}=whole-{uuid.uuid4().hex}")
        )

    def merge(self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Upsert ``df``. ``combine`` reduces existing and new rows to one per key, and must ignore duplicates."""
        self.table.recover()
        self.overwrite(combine(self.read(self.partitions_of(df)).unionByName(df)))

    def _with_segment(self, df: DataFrame, suffix: str = "") -> DataFrame:
        segment = concat(
            lit(f"{self._by}="), self._partition.cast("string"), lit(suffix)
        )
        return df.to(StructType.fromDDL(self.schema)).withColumn("segment", segment)
