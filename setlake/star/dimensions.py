"""Builders for the three dimensions. Source values are copied as is, including duplicates and nulls."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    year,
)

from setlake.operators.joins import skew_join

# Date range covered by the Date dimension after a full load.
CALENDAR_START = date(2024, 12, 1)
CALENDAR_END = date(2025, 12, 31)


def drop_segment(day: date | str) -> str:
    """Return the segment name that records which day's drop a dimension was loaded from."""
    return f"drop-{day}"


def sets_dimension(
    sets: DataFrame, themes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join sets to theme names within ``scope``, with one row per match and a null theme if unmatched."""
    theme_names = themes.select(
        *scope, col("id").alias("theme_id"), col("name").alias("Theme")
    )
    return skew_join(sets, theme_names, [*scope, "theme_id"], "left").select(
        *scope,
        col("set_num").alias("SetNumber"),
        col("name").alias("SetName"),
        col("year").alias("CreationYear"),
        col("num_parts").alias("NumberOfParts"),
        "Theme",
        col("img_url").alias("ImageURL"),
    )


def profile_dimension(profiles: DataFrame) -> DataFrame:
    """Build the Profile dimension with one row per profile document."""
    return profiles.select("user_id")


def accounts_dimension(profiles: DataFrame) -> DataFrame:
    """Build the Profile dimension for a multi-owner lake, with one row per account."""
    return profile_dimension(profiles).dropna().distinct()


def date_dimension(
    spark: SparkSession,
    start: date | Column = CALENDAR_START,
    end: date | Column = CALENDAR_END,
) -> DataFrame:
    """Return one row per day from ``start`` to ``end`` inclusive, or no rows if ``start`` is after ``end``."""
    bounds = spark.range(1, numPartitions=1).select(
        lit(start).alias("start"), lit(end).alias("end")
    )
    days = bounds.filter("start <= end").select(
        explode(sequence("start", "end")).alias("Date")
    )
    return days.withColumns(
        {"Month": month("Date"), "Day": dayofmonth("Date"), "Year": year("Date")}
    )


def date_dimension_covering(df: DataFrame, day: str) -> DataFrame:
    """Build the Date dimension, extending the default range to cover every value in the ``day`` column."""
    return date_dimension(
        df.sparkSession,
        least(lit(CALENDAR_START), df.select(F.min(day)).scalar()),
        greatest(lit(CALENDAR_END), df.select(F.max(day)).scalar()),
    )
