"""Queries that replay an archive directory through the streaming jobs, restarting between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlake.plans.restore import restore_fact
from setlake.sources.archive import Archive
from setlake.sources.lake import Lake
from setlake.star import model
from setlake.star.pages import prune_result_fields
from setlake.streaming.daily import DailyStar
from setlake.streaming.feeds import (
    CuratedPages,
    HourlyFetches,
    LandingReadiness,
    PagesWithProfiles,
)
from setlake.streaming.replay import Feed, replay
from setlake.streaming.star import CurrentProfiles, FactMerge, SetsDimension


def stream_raw_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages from JSON Lines files and return the daily volume of the curated table.

    A daily load reads only that day's directory and misses late-arriving files. The stream ingests
    every page exactly once.
    """
    job = CuratedPages(Lake.scratch(spark))
    replay(job, Feed(Archive(spark, data_dir).table("owned_pages"), file_format="json"))
    return job.daily_volume()


def stream_hourly_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, failed API calls and late arrivals for the owned-set feed.

    Used to monitor the feed. Pages are grouped by fetch hour, and a page is late if it landed more
    than an hour after it was fetched.
    """
    pages = Feed(prune_result_fields(Archive(spark, data_dir).table("owned_pages")))
    return replay(HourlyFetches(Lake.scratch(spark)), pages)


def stream_pages_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each page to its owner's profiles from the same day.

    The two feeds land independently. A joined row is emitted once both sides have arrived, however late.
    """
    archive = Archive(spark, data_dir)
    pages = Feed(prune_result_fields(archive.table("owned_pages")))
    profiles = Feed(archive.table("profile_drops"))
    return replay(PagesWithProfiles(Lake.scratch(spark)), pages, profiles)


def stream_landing_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and when all four daily load inputs landed, for each root and day.

    A scheduler can start a zone's load as soon as ``ready_at`` is set, instead of at a fixed time.
    """
    arrivals = (
        Archive(spark, data_dir).table("landing_files").select("path", "modified_at")
    )
    return replay(
        LandingReadiness(Lake.scratch(spark)), Feed(arrivals, arrived_at="modified_at")
    )


def stream_dim_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all catalog drops and return the Sets dimension.

    The dimension reflects the latest drop date, even if drops arrive out of order.
    """
    archive = Archive(spark, data_dir)
    job = SetsDimension(Lake.scratch(spark), archive.latest_drop("theme_drops"))
    return replay(job, Feed(archive.table("set_drops")))


def stream_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all profile documents and return the current profile for each account.

    The latest fetch is kept, regardless of arrival order. Documents with a null ``user_id`` are
    quarantined.
    """
    return replay(
        CurrentProfiles(Lake.scratch(spark)),
        Feed(Archive(spark, data_dir).table("profile_drops")),
    )


def stream_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stream of owned-set pages into the archived facts and return the result.

    Each new (owner, set) pair is inserted once, with the date of the earliest page that lists it.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    restore_fact(archive, lake)
    return replay(
        FactMerge(lake), Feed(prune_result_fields(archive.table("owned_pages")))
    )


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the single-owner load's four feeds and return the union of Sets and the updated archived facts.

    No scheduler has to wait for files: each day is loaded when its last input arrives, even out of
    order, and the final star schema is the same as if the days had been loaded in date order.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    restore_fact(archive, lake)
    job = DailyStar(lake)
    fact = replay(
        job,
        Feed(archive.table("set_drops")),
        Feed(archive.table("theme_drops"), arrived_at="row_id"),
        Feed(archive.table("owner_profile"), arrived_at="fetched_at"),
        Feed(prune_result_fields(archive.table("owned_pages"))),
    )
    return model.union_tables(
        {model.SETS: job.sets_dimension(), model.OWNED_SETS: fact}
    )
