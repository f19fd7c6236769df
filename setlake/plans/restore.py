"""Restore a landing zone and a lake from the archive so that a past day can be reloaded."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from setlake.session import run_concurrently
from setlake.sources import datasets
from setlake.sources.archive import FEED_TABLES, FIRST_DAY, Archive
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone
from setlake.sources.storage import temporary_folder
from setlake.sources.table import Table
from setlake.star import dimensions, facts, model


@contextmanager
def restored_zone(
    archive: Archive,
    feeds: Sequence[datasets.Dataset],
    days: Sequence[date],
    *alongside: Callable[[], object],
) -> Iterator[LandingZone]:
    """Yield a temporary landing zone populated with the archived drops for ``days``.

    The jobs in ``alongside`` run concurrently with the file writes.
    """
    with temporary_folder(archive.spark) as folder:
        zone = LandingZone(archive.spark, folder, feeds, only_declared=True)
        run_concurrently(
            archive.spark,
            [
                *(partial(land_drops, archive, zone, feed, days) for feed in feeds),
                *alongside,
            ],
        )
        yield zone


def restore_pre_load_state(
    archive: Archive,
    lake: Lake,
    day: date,
    profiles: datasets.Dataset = datasets.OWNER_PROFILE,
) -> AbstractContextManager[LandingZone]:
    """Set up a daily load: restore the day's files to a temporary zone and ``lake`` to the previous day's state."""
    prev_day = day - timedelta(days=1)
    feeds = (datasets.SETS, datasets.THEMES, profiles, datasets.OWNED_PAGES)
    return restored_zone(
        archive,
        feeds,
        [day],
        partial(restore_star, archive, lake, prev_day, profiles, calendar_end=prev_day),
    )


def land_drops(
    archive: Archive, zone: LandingZone, dataset: datasets.Dataset, days: Sequence[date]
) -> None:
    """Write one dataset's drops for ``days``. Inventories are undated: they were delivered once, on ``FIRST_DAY``."""
    drop_date = (
        lit(FIRST_DAY) if dataset in datasets.INVENTORY_DATASETS else col("drop_date")
    )
    zone.land(
        dataset,
        drop_date,
        archive.table(FEED_TABLES[dataset]).filter(drop_date.isin(*days)),
    )


def build_sets_for_day(archive: Archive, day: date) -> DataFrame:
    """Build the Sets dimension from one day's drops."""
    return dimensions.sets_dimension(
        archive.drop("set_drops", day), archive.drop("theme_drops", day)
    )


def restore_fact(archive: Archive, lake: Lake) -> Table:
    """Create the lake's fact table from the archived facts."""
    fact = lake.cleansed(model.OWNED_SETS)
    fact.create(facts.from_archived(archive.table("owned_facts")))
    return fact


def restore_star(
    archive: Archive,
    lake: Lake,
    day: date,
    profiles: datasets.Dataset = datasets.OWNER_PROFILE,
    calendar_end: date = dimensions.CALENDAR_END,
) -> None:
    """Create the lake's star schema from the archived facts and one day's drops."""
    dimension_dfs = {
        model.SETS: build_sets_for_day(archive, day),
        model.PROFILE: dimensions.profile_dimension(
            archive.drop(FEED_TABLES[profiles], day)
        ),
        model.DATE: dimensions.date_dimension(archive.spark, end=calendar_end),
    }
    jobs = [
        partial(lake.cleansed(name).create, df, dimensions.drop_segment(day))
        for name, df in dimension_dfs.items()
    ]
    run_concurrently(archive.spark, [*jobs, partial(restore_fact, archive, lake)])
