"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from dataclasses import replace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from setlake.landing.evolution import EvolvingTables
from setlake.plans import all_zones, publish
from setlake.plans.backfill import run_backfill
from setlake.plans.curate import curate
from setlake.plans.daily import run_daily_load, run_daily_load_by_owner
from setlake.plans.erasure import PersonalTable, erase_accounts
from setlake.plans.first_stars import load_first_stars
from setlake.plans.full import run_full_load
from setlake.plans.journal import RunOptions
from setlake.plans.preview import preview_daily_load
from setlake.plans.sql_refresh import refresh_from_sql
from setlake.sources import datasets
from setlake.sources.bulk_load import BulkLoad
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone, list_files
from setlake.sources.publication import Publication
from setlake.sources.warehouse import Warehouse
from setlake.star import facts, model
from setlake.streaming import daily, feeds, star

# Input datasets for each streaming job. LandingReadiness streams the file listing instead.
STREAM_INPUTS = {
    feeds.CuratedPages: [datasets.OWNED_PAGES],
    feeds.HourlyFetches: [datasets.OWNED_PAGES],
    feeds.PagesWithProfiles: [datasets.OWNED_PAGES, datasets.ACCOUNT_PROFILES],
    feeds.LandingReadiness: [],
    star.SetsDimension: [datasets.SETS],
    star.CurrentProfiles: [datasets.ACCOUNT_PROFILES],
    star.FactMerge: [datasets.OWNED_PAGES],
    daily.DailyStar: datasets.DAILY_INPUTS,
}
STREAM_JOBS = {job.name: job for job in STREAM_INPUTS}


def curate_day(spark: SparkSession, args: Namespace) -> None:
    """Copy a day's landing files to new curated tables."""
    _print_audit_summary(
        curate(
            _build_landing_zone(spark, args),
            _build_lake(spark, args),
            args.date,
            _build_run_options(args),
        )
    )


def full_load(spark: SparkSession, args: Namespace) -> None:
    """Build the curated tables and the star schema from one day's data."""
    _print_audit_summary(
        run_full_load(
            _build_landing_zone(spark, args),
            _build_lake(spark, args),
            args.date,
            _build_run_options(args),
            args.many_owners,
        )
    )


def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load a later day into an existing lake, or reload the latest day from corrected files."""
    load_fn = run_daily_load_by_owner if args.many_owners else run_daily_load
    load_fn(
        _build_landing_zone(spark, args),
        _build_lake(spark, args),
        args.date,
        _build_run_options(args),
    )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Dry-run a single-owner daily load and show what would change."""
    preview_daily_load(
        _build_landing_zone(spark, args), _build_lake(spark, args), args.date
    ).show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range, skipping days with missing inputs."""
    report = run_backfill(
        _build_landing_zone(spark, args),
        _build_lake(spark, args),
        args.first,
        args.last,
        _build_run_options(args),
    )
    print(f"loaded {len(report.loaded)} days, skipped {len(report.skipped)}")


def load_all(spark: SparkSession, args: Namespace) -> None:
    """Load facts from every landing zone under a directory."""
    all_zones.load_all_zones(list_files(spark, args.landing), _build_lake(spark, args))


def first_stars(spark: SparkSession, args: Namespace) -> None:
    """Build the initial star schema for every landing zone under a directory, quarantining malformed records."""
    load_first_stars(list_files(spark, args.landing), _build_lake(spark, args))


def evolve(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV files from all landing zones under a directory, adding columns and widening types as needed."""
    EvolvingTables(_build_lake(spark, args)).load(list_files(spark, args.landing))


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh a table from a SQL query over a day's sets, themes, profiles, owned_sets and date views."""
    refresh_from_sql(
        _build_landing_zone(spark, args),
        _build_lake(spark, args),
        args.date,
        args.table,
        args.text,
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the given accounts' rows from cleansed tables and output an erasure report."""
    lake = _build_lake(spark, args)
    column_by_table = dict(
        qualified_name.split(".", 1) for qualified_name in args.columns
    )
    personal_tables = {
        name: PersonalTable(lake.cleansed(name), column)
        for name, column in column_by_table.items()
    }
    _write_or_show(
        erase_accounts(lake, spark.read.parquet(args.accounts), personal_tables), args
    )


def apply_prices(spark: SparkSession, args: Namespace) -> None:
    """Merge owner-entered purchase dates and prices into the fact table."""
    lake = _build_lake(spark, args)
    price_entries = spark.read.parquet(args.entries)
    facts.apply_price_entries(
        lake.cleansed(model.OWNED_SETS), price_entries, lake.quarantine("PriceEntries")
    )


def sync_disposals(spark: SparkSession, args: Namespace) -> None:
    """Sync the fact table with the owned-set lists written by the curated_pages stream."""
    lake = _build_lake(spark, args)
    facts.sync_with_lists(
        lake.cleansed(model.OWNED_SETS),
        lake.curated_history(datasets.OWNED_PAGES).read(),
    )


def publish_lake(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the star schema tables in a SQL warehouse."""
    publish.publish_star(_build_lake(spark, args), _build_warehouse(spark, args))


def publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish the changed rows of one star schema table to a SQL warehouse. The first run publishes the full table."""
    lake = _build_lake(spark, args)
    publication = Publication(lake, _build_warehouse(spark, args), args.table)
    df = lake.cleansed(args.table).read()
    if publication.takes_changes():
        publication.send_changes(df).groupBy("action").sum("n_rows").show()
    else:
        publication.replace(df)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Run the daily load, publish it, and reconcile the warehouse against the lake."""
    zone = _build_landing_zone(spark, args)
    lake = _build_lake(spark, args)
    warehouse = _build_warehouse(spark, args)
    publish.run_nightly(
        zone, lake, warehouse, args.date, _build_run_options(args), args.many_owners
    ).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files it has not yet processed."""
    job_cls = STREAM_JOBS[args.job]
    streams = [
        _build_landing_zone(spark, args).stream(dataset, args.files_per_batch)
        for dataset in STREAM_INPUTS[job_cls]
    ]
    streams = streams or [
        list_files(
            spark, args.landing, as_stream=True, files_per_batch=args.files_per_batch
        )
    ]
    job_kwargs = {"buckets": args.buckets} if job_cls is star.CurrentProfiles else {}
    job_cls(_build_lake(spark, args), **job_kwargs).start(
        *streams, every=args.every
    ).awaitTermination()


def tables(spark: SparkSession, args: Namespace) -> None:
    """List the lake's tables and their obsolete directories."""
    for table in _build_lake(spark, args).tables():
        print(table.name, table.location)
        for obsolete_dir in table.leftovers():
            print("  no longer needed:", obsolete_dir)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL on the lake's tables."""
    lake = _build_lake(spark, args)
    if args.into:
        lake.cleansed(args.into).replace(lake.sql(args.text))
    else:
        _write_or_show(lake.sql(args.text), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on an archive."""
    parameters = inspect.signature(args.query).parameters
    query_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in parameters and value is not None
    }
    if "lake" in query_kwargs:
        query_kwargs["lake"] = _build_lake(spark, args)
    if "warehouse" in query_kwargs:
        query_kwargs["warehouse"] = _build_warehouse(spark, args)
    _write_or_show(args.query(spark, args.archive, **query_kwargs), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _print_audit_summary(audit: DataFrame) -> None:
    """Print audit totals by status. The per-dataset rows are stored in the lake's ``audit_Loads`` table."""
    audit.groupBy("status").agg(
        {"dataset": "count", "n_rows": "sum", "n_quarantined": "sum"}
    ).show()


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(quarantine=args.quarantine)


def _build_landing_zone(spark: SparkSession, args: Namespace) -> LandingZone:
    known_datasets = (
        datasets.MANY_OWNER_DATASETS
        if getattr(args, "many_owners", False)
        else datasets.ONE_OWNER_DATASETS
    )
    custom_sources = [
        datasets.Source(name, **settings)
        for name, settings in _load_settings(args.sources).items()
    ]
    return LandingZone(
        spark,
        args.landing,
        known_datasets,
        args.only_declared,
        [*datasets.SOURCES, *custom_sources],
    )


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.database, args.format)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    bulk_load = BulkLoad(**_load_settings(args.bulk_load)) if args.bulk_load else None
    warehouse = Warehouse(
        spark, args.warehouse, _load_settings(args.properties), args.schema, bulk_load
    )
    return replace(warehouse, index_statement=None) if args.no_index else warehouse


def _load_settings(path: Path | None) -> dict:
    """Load optional JSON settings. Credentials come from files because other local users can see CLI arguments."""
    return json.loads(path.read_text(encoding="utf-8")) if path else {}
