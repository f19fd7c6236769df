"""Read access to the archive, a directory of Parquet tables containing the full history of every feed.

A *drop* is a feed's daily batch: all rows in its table with the same ``drop_date``.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from setlake.sources import datasets

# Start date of the feeds, and the only date on which inventories were delivered.
FIRST_DAY = date(2025, 1, 2)

FEED_TABLES = {
    datasets.SETS: "set_drops",
    datasets.THEMES: "theme_drops",
    datasets.INVENTORIES: "inventories",
    datasets.INVENTORY_PARTS: "inventory_parts",
    datasets.INVENTORY_SETS: "inventory_sets",
    datasets.OWNED_PAGES: "owned_pages",
    datasets.OWNER_PROFILE: "owner_profile",
    datasets.ACCOUNT_PROFILES: "profile_drops",
}

SCHEMAS = {
    **{table: dataset.schema for dataset, table in FEED_TABLES.items()},
    "owned_facts": "set_num string, profile_id bigint, owned_date date, price decimal(10,2)",
    "price_entries": (
        "entry_id bigint, user_id bigint, set_num string, purchase_date date, price decimal(10,2),"
        " entered_at timestamp, landed_at timestamp"
    ),
    "landing_files": "path string, size_bytes bigint, modified_at timestamp, content string",
}


class Archive:
    """Reader for ``<folder>/<table>.parquet``, which may be a single file or a partitioned directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def drop(self, name: str, day: date) -> DataFrame:
        return self.table(name).filter(col("drop_date") == day)

    def earliest_drop(self, name: str) -> DataFrame:
        return self._drop_picked_by(F.min, name)

    def latest_drop(self, name: str) -> DataFrame:
        """Return the drop with the latest ``drop_date``, regardless of arrival time."""
        return self._drop_picked_by(F.max, name)

    def last_day(self, *names: str) -> date | None:
        """Return the latest ``drop_date`` across the given tables."""
        drop_dates = reduce(
            DataFrame.union, (self.table(name).select("drop_date") for name in names)
        )
        return drop_dates.select(F.max("drop_date")).first()[0]

    def _drop_picked_by(self, agg_func, name: str) -> DataFrame:
        df = self.table(name)
        return df.filter(col("drop_date") == df.select(agg_func("drop_date")).scalar())
