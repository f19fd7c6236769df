"""Lineage truncation that survives executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from setlake.sources.storage import StoragePath, scratch_folder, temporary_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to shared scratch storage and read it back.

    Unlike a checkpoint, the Parquet copy gives the optimizer accurate size statistics and supports pruning.
    """
    return _copy(rows, scratch_folder(rows.sparkSession))


def materialize_partitioned(rows: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``columns``, so that filters on them use partition pruning."""
    path = str(scratch_folder(rows.sparkSession) / "rows")
    rows.write.partitionBy(*columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the copy on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _copy(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _copy(rows: DataFrame, folder: StoragePath) -> DataFrame:
    path = str(folder / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
