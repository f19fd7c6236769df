"""Lookup tables with exactly one row per key, for joins that must not drop or duplicate fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from setlake.operators.ranking import latest_per_key
from setlake.sources.archive import Archive


def current_sets(archive: Archive) -> DataFrame:
    """Return the latest catalog drop, deduplicated to the last ingested row per set number."""
    return _latest_per_non_null_key(
        archive.latest_drop("set_drops"), "set_num", "row_id"
    )


def current_themes(archive: Archive) -> DataFrame:
    """Return the latest theme drop, deduplicated to the last ingested row per ``id`` (renamed to ``theme_id``)."""
    return _latest_per_non_null_key(
        archive.latest_drop("theme_drops"), "id", "row_id"
    ).withColumnRenamed("id", "theme_id")


def current_profiles(archive: Archive) -> DataFrame:
    """Return the latest profile for each account."""
    return _latest_per_non_null_key(
        archive.table("profile_drops"), "user_id", "drop_date", "fetched_at", "fetch_id"
    )


def current_inventories(archive: Archive) -> DataFrame:
    """Return each ``set_num`` with the ``inventory_id`` of its highest version."""
    latest_df = _latest_per_non_null_key(
        archive.table("inventories"), "set_num", "version_no", "id"
    )
    return latest_df.select("set_num", col("id").alias("inventory_id"))


def _latest_per_non_null_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    return latest_per_key(df.filter(col(key).isNotNull()), [key], order_by)
