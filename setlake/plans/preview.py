"""Dry run of the daily load. An SCD type 1 refresh keeps no history, so bad drops should be caught beforehand."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from setlake.functions.values import total
from setlake.operators.joins import anti_join
from setlake.operators.merge import compare_row_counts, union_by_name
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.landing_zone import LandingZone
from setlake.star import dimensions, facts, model, pages

COUNT_COLUMNS = ("n_unchanged", "n_inserted", "n_updated", "n_deleted")


def preview_daily_load(zone: LandingZone, lake: Lake, load_date: date) -> DataFrame:
    """Count the rows the single-owner daily load would keep, insert, update and delete in each star schema table.

    Dimensions have no key, so a changed row counts as one delete and one insert. A fact row
    counts as updated if its owner changes. Nothing is written.
    """
    zone.require(datasets.DAILY_INPUTS, load_date)
    sets, themes, profile, owned_pages = (
        zone.read(dataset, load_date) for dataset in datasets.DAILY_INPUTS
    )
    stored = model.read_tables(lake)
    changes = {
        model.SETS: _count_refresh_changes(
            stored[model.SETS], dimensions.sets_dimension(sets, themes)
        ),
        model.PROFILE: _count_refresh_changes(
            stored[model.PROFILE], dimensions.profile_dimension(profile)
        ),
        model.DATE: _count_refresh_changes(
            stored[model.DATE], dimensions.date_dimension(lake.spark, end=load_date)
        ),
        model.OWNED_SETS: _count_merge_changes(
            stored[model.OWNED_SETS], owned_pages, facts.get_sole_owner(profile)
        ),
    }
    return union_by_name(_summarize_changes(name, df) for name, df in changes.items())


def _count_refresh_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    n_unchanged = least("n_old", "n_new")
    return compare_row_counts(old, new).withColumns(
        {
            "n_unchanged": n_unchanged,
            "n_inserted": col("n_new") - n_unchanged,
            "n_deleted": col("n_old") - n_unchanged,
        }
    )


def _count_merge_changes(
    fact: DataFrame, owned_pages: DataFrame, owner_id: int | None
) -> DataFrame:
    is_same_owner = col("Profile_ID").eqNullSafe(owner_id).cast("int")
    existing = fact.select(
        is_same_owner.alias("n_unchanged"), (1 - is_same_owner).alias("n_updated")
    )
    inserted = anti_join(
        pages.explode_set_numbers(owned_pages), fact, ["set_num"]
    ).select(lit(1).alias("n_inserted"))
    return union_by_name([existing, inserted])


def _summarize_changes(table_name: str, changes: DataFrame) -> DataFrame:
    sums = (
        total(name if name in changes.columns else lit(0)).alias(name)
        for name in COUNT_COLUMNS
    )
    return changes.agg(lit(table_name).alias("table_name"), *sums)
