"""Rebuild a lake from its landing zone history."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql.functions import col

from setlake.errors import InvalidInputError
from setlake.plans.daily import DAILY_LOAD, owner_on, run_daily_load
from setlake.plans.full import FULL_LOAD, run_full_load
from setlake.plans.journal import Run, RunOptions
from setlake.session import create_small_df, run_concurrently
from setlake.sources.datasets import DAILY_INPUTS
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone

log = logging.getLogger(__name__)

SKIPPED_TABLE = "SkippedDays"


class BackfillReport(NamedTuple):
    """The days loaded by one backfill call, and the skipped days with their missing inputs."""

    loaded: list[date]
    skipped: dict[date, list[str]]


def run_backfill(
    zone: LandingZone,
    lake: Lake,
    first_day: date,
    last_day: date,
    options: RunOptions = RunOptions(),
    days_per_load: int = 31,
) -> BackfillReport:
    """Backfill the lake, with the same result as a full load of ``first_day`` and a daily load of each later day.

    Days that a daily load would reject (a missing input or multiple profiles) are skipped entirely and recorded
    in the audit table ``SkippedDays``. Up to ``days_per_load`` days are batched into one daily load, so the fact
    table is scanned and the dimensions are written once per batch. Quarantine has to read every file, so when
    it is enabled each day is loaded separately. A rerun resumes after the last completed day.
    """
    loaded = []
    if not any(run.is_finished for run in Run.history(lake, FULL_LOAD)):
        run_full_load(zone, lake, first_day, options)
        loaded.append(first_day)

    runs = Run.history(lake, FULL_LOAD) + Run.history(lake, DAILY_LOAD)
    last_finished_day = max(
        date.fromisoformat(run.name) for run in runs if run.is_finished
    )
    last_started_day = max(date.fromisoformat(run.name) for run in runs)

    ready, skipped = [], {}
    days = date_range(max(first_day, last_finished_day + timedelta(days=1)), last_day)
    for day, missing in zip(
        days,
        run_concurrently(
            lake.spark,
            [partial(_find_missing_inputs, zone, day, options) for day in days],
        ),
    ):
        if missing:
            skipped[day] = missing
            log.warning("skipping %s, which lacks %s", day, ", ".join(missing))
        else:
            ready.append(day)
    _store_skipped_days(lake, days, skipped)

    # An interrupted load may have already written its facts, so resume it with its original last day.
    interrupted = [day for day in ready if day <= last_started_day]
    pending = ready[len(interrupted) :]
    batch_size = 1 if options.quarantine else days_per_load
    batches = [interrupted] + [
        pending[start : start + batch_size]
        for start in range(0, len(pending), batch_size)
    ]
    for *earlier_days, day in filter(None, batches):
        run_daily_load(zone, lake, day, options, earlier_days)
    return BackfillReport(loaded + ready, skipped)


def _find_missing_inputs(
    zone: LandingZone, day: date, options: RunOptions
) -> list[str]:
    if missing := zone.missing(DAILY_INPUTS, day):
        return [str(dataset) for dataset in missing]
    try:
        owner_on(zone, day, options)
    except InvalidInputError:
        return ["a sole profile"]
    return []


def _store_skipped_days(
    lake: Lake, checked_days: list[date], skipped: dict[date, list[str]]
) -> None:
    table = lake.audit(SKIPPED_TABLE)
    rows = [(day, ", ".join(missing)) for day, missing in skipped.items()]
    df = create_small_df(lake.spark, "load_date date, lacks string", rows)
    table.replace(
        df.union(table.read().filter(~col("load_date").isin(checked_days)))
        if table.exists()
        else df
    )


def date_range(first_day: date, last_day: date) -> list[date]:
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
