"""DataFrame union and comparison."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each distinct row of either table with its count in each, as ``n_old`` and ``n_new``.

    The comparison is null-safe. It uses a single aggregation, so heavily duplicated rows do not cause skew.
    """
    combined = union_by_name(
        [old.withColumn("_is_new", lit(False)), new.withColumn("_is_new", lit(True))]
    )
    return combined.groupBy(*new.columns).agg(
        count_if(~col("_is_new")).alias("n_old"), count_if("_is_new").alias("n_new")
    )
