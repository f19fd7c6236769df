"""Run the load and publish jobs end to end on an archive folder.

Each query restores its job's input landing files and tables, runs the job and returns the stored
output. ``lake`` must be empty; if omitted, tables are written to scratch space. If ``warehouse`` is
omitted, publishing uses an in-process database, which only a single-process session can access.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime, time, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setlake.operators.materialize import materialize
from setlake.operators.merge import union_by_name
from setlake.plans import erasure
from setlake.plans.all_zones import load_all_zones
from setlake.plans.backfill import date_range, run_backfill
from setlake.plans.first_stars import load_first_stars
from setlake.plans.preview import preview_daily_load
from setlake.plans.restore import (
    restore_fact,
    restore_star,
    restore_pre_load_state,
    restored_zone,
    build_sets_for_day,
)
from setlake.plans.sql_refresh import refresh_from_sql
from setlake.session import create_empty_df, run_concurrently
from setlake.sources import datasets
from setlake.sources.archive import FEED_TABLES, FIRST_DAY, Archive
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone
from setlake.sources.storage import temporary_folder
from setlake.star import model

LISTED_SETS_SQL = """
    SELECT s.set_num AS SetNumber, s.name AS SetName, t.name AS Theme, coalesce(listed.n, 0) AS TimesListed
    FROM sets s
    LEFT JOIN themes t ON s.theme_id = t.id
    LEFT JOIN (SELECT set_num, count(*) AS n FROM owned_sets GROUP BY set_num) listed ON listed.set_num = s.set_num
"""


def sql_table_refresh(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (date(2025, 1, 3), date(2025, 1, 8)),
) -> DataFrame:
    """Create the ListedSets table with SQL from the first day's inputs, refresh it for each later day and return it.

    A custom table needs only a SQL statement. This one enriches each catalog row with its theme
    and the number of times it appears in the day's owned-set pages.
    """
    lake = Lake.scratch(spark)
    with restored_zone(
        Archive(spark, data_dir), datasets.DAILY_INPUTS, load_dates
    ) as zone:
        for day in load_dates:
            refresh_from_sql(zone, lake, day, "ListedSets", LISTED_SETS_SQL)
    return lake.cleansed("ListedSets").read()


def daily_load_preview(
    spark: SparkSession, data_dir: str, load_date: date = date(2025, 1, 3)
) -> DataFrame:
    """Dry-run the single-owner daily load and count its inserts, updates and deletes per star schema table.

    A truncated catalog file shows up as a large number of deletes before the dimension is overwritten.
    """
    lake = Lake.scratch(spark)
    with restore_pre_load_state(Archive(spark, data_dir), lake, load_date) as zone:
        return materialize(preview_daily_load(zone, lake, load_date))


def load_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    lake: Lake | None = None,
) -> DataFrame:
    """Load every archived day from ``first_day`` onward into an empty lake and return the fact table.

    This rebuilds a lost lake. Days are processed in date order, not arrival order. Days with a missing input
    are skipped, logged and recorded in the lake's audit table ``SkippedDays``.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    last_day = (
        archive.last_day(*map(FEED_TABLES.get, datasets.DAILY_INPUTS)) or first_day
    )
    with restored_zone(
        archive, datasets.DAILY_INPUTS, date_range(first_day, last_day)
    ) as zone:
        run_backfill(zone, lake, first_day, last_day)
    return lake.cleansed(model.OWNED_SETS).read()


def load_all_roots(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load the facts of every landing zone directly from its raw file contents.

    Loading thousands of small single-owner zones separately would take thousands of jobs. Each ``root``
    gets the same rows that its own full load and daily loads would produce.
    """
    return load_all_zones(
        Archive(spark, data_dir).table("landing_files"), lake or Lake.scratch(spark)
    ).read()


def load_with_quarantine(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Build each zone's initial star schema from raw files; return its tables unioned with the quarantined paths.

    A malformed record in one zone must not block thousands of other zones. It is quarantined with its raw
    text and a reason, and an audit table counts the valid and quarantined records in every file.
    """
    tables = load_first_stars(
        Archive(spark, data_dir).table("landing_files"), lake or Lake.scratch(spark)
    )
    df = model.union_tables(
        {name: table.read() for name, table in tables.items()}
    ).drop("record", "reason")
    return df.select("root", *df.drop("root").columns)
