"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, lit, max_by, struct, when


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can always split skewed partitions.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. That fails in the most common case, a join to a side
    that was just aggregated by the same key. Masking the keys' partitioning from the planner gives
    the join its own shuffles. A side that turns out to be small is still broadcast.
    """
    joined = _mask_partitioning(left, on).join(
        _mask_partitioning(right, on), list(on), how
    )
    return _mask_partitioning(joined, on)


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` with no matching key in ``right``. Only distinct keys of ``right`` are shuffled."""
    return skew_join(left, right.select(*on).distinct(), on, "left_anti").select(
        *left.columns
    )


def anti_join_unique(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like ``anti_join``, for a ``left`` with unique keys. No key can be skewed, so shuffles are reused."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti").select(
        *left.columns
    )


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    version_date_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Left join each row to the latest version of its key dated on or before the row's date.

    Among versions with the same date, the greatest ``tiebreak_col`` wins. Both sides are first aggregated
    to one row per key and day, so each forward-fill window partition is bounded by the number of days.
    ``df`` is read twice.
    """
    value_cols = [name for name in versions.columns if name not in (key, tiebreak_col)]
    version_events = versions.select(
        key,
        col(version_date_col).alias(date_col),
        tiebreak_col,
        struct(*value_cols).alias("_version"),
    )
    lookup_keys = df.select(key, date_col, lit(True).alias("_asked"))
    timeline = (
        version_events.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(
            max_by("_version", tiebreak_col).alias("_version"),
            F.max("_asked").alias("_asked"),
        )
    )
    effective_version = last("_version", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    resolved = (
        timeline.withColumn("_version", effective_version)
        .filter("_asked")
        .select(key, date_col, "_version.*")
    )
    return skew_join(df, resolved, [key, date_col], "left")


def _mask_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Wrap the keys in identity expressions so that the planner does not recognize their partitioning."""
    return df.withColumns({key: when(col(key).isNotNull(), col(key)) for key in keys})
