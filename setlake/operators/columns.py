"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating ``expr`` (such as text parsing) only once per row.

    The optimizer inlines a column's expression into every filter that uses it, but never inlines a generator.
    """
    return df.withColumn(name, explode_outer(array(expr)))
