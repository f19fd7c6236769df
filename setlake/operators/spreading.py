"""Repartitioning for explodes and joins with high fan-out, to balance the work across tasks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.session import shuffle_width


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique ``key`` if ``df`` has too few partitions for the cluster, else return it unchanged.

    Spark splits a scan by compressed size, which is a poor estimate of the cost of parsing its text.
    """
    n_partitions = shuffle_width(df.sparkSession)
    return (
        df.repartition(n_partitions, key)
        if df.rdd.getNumPartitions() * 2 <= n_partitions
        else df
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in ``output_col``.

    Ranges are split into chunks, which are repartitioned across the cluster before being exploded.
    """
    chunks = df.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(chunk)))
    )
    numbers = sequence(col("_from"), least(col("_from") + (chunk - 1), last))
    repartitioned = chunks.repartition(shuffle_width(df.sparkSession))
    return repartitioned.withColumn(output_col, explode(numbers)).drop("_from")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    block_size: int = 256,
    pairs_per_task: int = 5_000_000,
    n_partners: str | None = None,
) -> DataFrame:
    """Inner join with salting, so the output is evenly partitioned even if a key is skewed on both sides.

    Adaptive query execution splits a join by input size and does not account for fan-out. Here each side of
    a key is salted into blocks, so that each pair of blocks joins independently and produces about ``block_size``
    squared rows. The partition count scales with the output row count. Both sides are read twice, but ``right``
    is read only once if ``n_partners`` names a column of ``left`` holding the key's row count in ``right``.
    """
    n_left = col("_n_left")
    n_right = col("_n_right")
    if n_partners:
        counts = materialize(
            left.groupBy(key).agg(
                count("*").alias("_n_left"), F.max(n_partners).alias("_n_right")
            )
        )
    else:
        left_counts, right_counts = (df.groupBy(key).count() for df in (left, right))
        counts = materialize(
            left_counts.toDF(key, "_n_left").join(
                right_counts.toDF(key, "_n_right"), key
            )
        )
    n_pairs = counts.select(F.sum(n_left.cast("double") * n_right)).first()[0] or 0
    n_partitions = max(
        shuffle_width(left.sparkSession), math.ceil(n_pairs / pairs_per_task)
    )

    def count_blocks(n_rows: Column, n_other_rows: Column) -> Column:
        return ceil(n_rows * least(n_other_rows, lit(block_size)) / block_size**2)

    blocks = counts.select(
        key,
        count_blocks(n_left, n_right).alias("_left"),
        count_blocks(n_right, n_left).alias("_right"),
    )
    skewed_keys = materialize(blocks.filter("_left > 1 OR _right > 1"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_block_counts = skew_join(df, skewed_keys, [key], "left").fillna(
            {"_left": 1, "_right": 1}
        )
        salted = with_block_counts.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        ).repartition(n_partitions, *join_keys)

    join_keys = [key, "_left", "_right"]
    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )
