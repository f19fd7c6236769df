"""Refresh a stored table by running user-supplied SQL over one day's inputs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from setlake.plans.curate import read_together
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone
from setlake.sources.table import Table
from setlake.star import dimensions, pages


def refresh_from_sql(
    zone: LandingZone, lake: Lake, load_date: date, table_name: str, statement: str
) -> Table:
    """Create or overwrite a cleansed table from a query, matching columns by name.

    In addition to the lake's tables, the query can read the day's files as the temporary views ``sets``,
    ``themes``, ``profiles`` and ``owned_sets``, and the date dimension up to that day as ``date``. These views
    shadow lake tables with the same names. If the query fails, the table is unchanged.
    """
    zone.require(datasets.DAILY_INPUTS, load_date)
    sets, themes, profiles, owned_pages = read_together(
        zone, datasets.DAILY_INPUTS, load_date
    ).values()
    views = {
        "sets": sets,
        "themes": themes,
        "profiles": dimensions.profile_dimension(profiles),
        "owned_sets": pages.explode_set_numbers(owned_pages),
        "date": dimensions.date_dimension(lake.spark, end=load_date),
    }
    table = lake.cleansed(table_name)
    with _temporary_views(lake.spark, views):
        table.replace(lake.sql(statement), dimensions.drop_segment(load_date))
    return table


@contextmanager
def _temporary_views(
    spark: SparkSession, views: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register temporary views; on exit, drop them and restore any views they replaced."""
    existing_names = {
        row.viewName.lower()
        for row in spark.sql("SHOW VIEWS").collect()
        if row.isTemporary
    }
    previous_views = {
        name: spark.table(name) for name in views if name in existing_names
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    try:
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in previous_views.items():
            df.createTempView(name)
