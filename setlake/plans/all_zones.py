"""Load the facts of many single-owner landing zones in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_if,
    lit,
    max_by,
    when,
)

from setlake.landing import ingest
from setlake.landing.manifest import get_daily_inputs
from setlake.landing.records import filter_files_by_suffix, json_lines
from setlake.operators.joins import skew_join
from setlake.operators.materialize import cached
from setlake.operators.merge import union_by_name
from setlake.session import run_concurrently
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.table import Table
from setlake.star import facts, pages

ZONE_DAY_KEYS = ["root", "drop_date"]
FACT_TABLE = "OwnedSetsByRoot"
REPORT_TABLE = "LoadDaysByRoot"
QUARANTINE_TABLE = "JsonLines"


def load_all_zones(files: DataFrame, lake: Lake) -> Table:
    """Write the facts that a full load and all daily loads would produce for each root in ``files``.

    Also writes a report by root and day with the reason for any rejection, and quarantines malformed
    JSON lines. The number of Spark jobs does not depend on the number of roots or days.
    """
    inputs = get_daily_inputs(files)
    lines = json_lines(filter_files_by_suffix(inputs, ".json"), "input", *ZONE_DAY_KEYS)
    owned_lines, profile_lines = (
        lines.filter(col("input") == str(dataset)).drop("input")
        for dataset in (datasets.OWNED_PAGES, datasets.OWNER_PROFILE)
    )
    report = lake.cleansed(REPORT_TABLE)
    curated = lake.curated(datasets.OWNED_PAGES)
    jobs = [
        lambda: report.replace(
            build_day_report(
                inputs, ingest.documents(profile_lines, ingest.PROFILE_DOCUMENT_SCHEMA)
            )
        ),
        lambda: curated.replace(
            ingest.documents(owned_lines, ingest.OWNED_DOCUMENT_SCHEMA)
        ),
        lambda: lake.quarantine(QUARANTINE_TABLE).replace(
            ingest.get_corrupt_lines(lines)
        ),
    ]
    with cached(lines):
        run_concurrently(lake.spark, jobs)
    fact = lake.cleansed(FACT_TABLE)
    fact.replace(replay_facts(curated.read(), report.read()))
    return fact


def build_day_report(inputs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per root and day with its owner and, if it cannot be loaded, the reason in ``refusal``."""
    missing_inputs = (
        when(count_if(col("input") == name) == 0, name)
        for name in map(str, datasets.DAILY_INPUTS)
    )
    combined = union_by_name(
        [
            inputs.select(*ZONE_DAY_KEYS, "input"),
            profiles.select(*ZONE_DAY_KEYS, "user_id"),
        ]
    )
    days = combined.groupBy(*ZONE_DAY_KEYS).agg(
        concat_ws(", ", *missing_inputs).alias("absent"),
        count_if(col("input").isNull()).alias("n_profiles"),
        F.max("user_id").alias("user_id"),
    )
    rejection_reason = when(
        col("absent") != "", concat(lit("missing "), "absent")
    ).when(col("n_profiles") > 1, "several profiles")
    return days.select(*ZONE_DAY_KEYS, "user_id", rejection_reason.alias("refusal"))


def replay_facts(documents: DataFrame, day_report: DataFrame) -> DataFrame:
    """Compute each root's facts, treating its first loadable day as a full load and later days as daily loads."""
    root_window = Window.partitionBy("root")
    has_daily_load = count("*").over(root_window) > 1
    loads = day_report.filter(col("refusal").isNull()).select(
        *ZONE_DAY_KEYS,
        (col("drop_date") > F.min("drop_date").over(root_window)).alias("is_daily"),
        when(has_daily_load, max_by("user_id", "drop_date").over(root_window)).alias(
            "last_owner"
        ),
    )
    owned_sets = pages.explode_set_numbers(
        skew_join(documents, loads, ZONE_DAY_KEYS), *loads.columns
    )
    day, price = (
        when(col("is_daily"), value)
        for value in (col("drop_date"), facts.PLACEHOLDER_PRICE)
    )
    inserted = facts.select_first_arrivals(owned_sets, "drop_date", scope=["root"])
    return inserted.select("root", *facts.fact_columns(col("last_owner"), day, price))
