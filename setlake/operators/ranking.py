"""Deduplication and ranking within groups, without sorting an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by`` values. Nulls sort lowest; tied rows must be duplicates."""
    return top_k(df, keys, [desc(name) for name in order_by], 1).drop("rank")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key, assuming that rows with equal keys are duplicates."""
    return latest_per_key(df, keys, keys)


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Keys must be non-null and ``order_by`` must define a total order.

    A global sort spreads a large group over many partitions, each of which numbers its own rows. The window
    that converts those numbers into ranks sees only one row per group and partition.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(*keys, *order_by).withColumns(position_cols))
    partition_stats = numbered.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    last_rank = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_rank - col("_last_place")).alias("_offset")
    )
    return skew_join(numbered, offsets, [*keys, "_slice"]).select(
        *df.columns, (col("_place") + col("_offset")).alias("rank")
    )


def with_lag_or_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    expr: Column,
    name: str,
    step: int = -1,
) -> DataFrame:
    """Add the ``lag`` of ``expr`` (``lead`` if ``step`` is positive) as ``name``, for groups too large for a window."""
    ranked = rank_all(df, keys, order_by)
    shifted = ranked.select(*keys, (col("rank") - step).alias("rank"), expr.alias(name))
    return ranked.join(shifted, [*keys, "rank"], "left").select(*df.columns, name)
