"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType

from setlake.operators.materialize import materialize, materialized
from setlake.session import shuffle_width

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_to_scratch(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and let Spark clean up the upstream shuffle files immediately."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_to_scratch``, but delete the copy on exit. Use for large, short-lived intermediates."""
    with ExitStack() as stack:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized_rows = stack.enter_context(materialized(rows))
        yield materialized_rows


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    With Spark's 64 MB default, each task holds twice that off-heap, and allocators do not release the memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def apply_arrow_udf(
    func: Callable, result_type: DataType | str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF in small batches. It takes arrays or iterators of arrays."""
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(func, result_type)(*columns)


def pack_columns(rows: DataFrame) -> DataFrame:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"))


def text_or_empty(text_col: Column | str) -> Column:
    return coalesce(text_col, lit(""))


def document_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return struct(
        col(id_col).alias("doc_id"),
        xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each array element."""
    return transform(array(value), lambda x: func(x))[0]


def task_count(spark: SparkSession, n_rows: int, min_rows: int, max_rows: int) -> int:
    """Return enough tasks to stay within ``max_rows`` each, and to fill the cluster if each gets about ``min_rows``."""
    return max(
        1,
        math.ceil(n_rows / max_rows),
        min(shuffle_width(spark), math.ceil(n_rows / min_rows)),
    )


def estimate_shard_count(rows: DataFrame, bytes_per_shard: int) -> int:
    """Choose a shard count for data derived from ``rows``, using the optimizer's size estimate.

    The optimizer treats an unknown size as very large, which only results in smaller shards.
    """
    n_bytes = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(8 * n_partitions, n_bytes // bytes_per_shard), 1 << 40)


def range_partition(
    rows: DataFrame, n_partitions: int, *sort_cols: Column | str
) -> DataFrame:
    """Split ``rows`` into range partitions of roughly equal size, regardless of the value distribution."""
    return (
        rows.repartitionByRange(n_partitions, *sort_cols)
        if n_partitions > 1
        else rows.coalesce(1)
    )
