"""The four tables of the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from setlake.operators.merge import union_by_name
from setlake.sources.lake import Lake

SETS = "Sets"
PROFILE = "Profile"
DATE = "Date"
OWNED_SETS = "OwnedSets"

# Natural key of each table. The feeds do not guarantee that it is unique or non-null.
TABLE_KEYS = {
    SETS: "SetNumber",
    PROFILE: "user_id",
    DATE: "Date",
    OWNED_SETS: "set_num",
}


def read_tables(lake: Lake) -> dict[str, DataFrame]:
    return {name: lake.cleansed(name).read() for name in TABLE_KEYS}


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a ``table_name`` column that identifies each row's source."""
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
