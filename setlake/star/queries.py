"""Star schema operations that run against an archive directory.

Operations that write a table create it in ``lake``, or in a scratch lake if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from setlake.plans.restore import restore_fact, build_sets_for_day
from setlake.session import run_concurrently
from setlake.sources.archive import FIRST_DAY, Archive
from setlake.sources.lake import Lake
from setlake.star import accounts, dimensions, facts, history, keys, model, pages


def dim_sets(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Create the Sets dimension from the latest set and theme drops.

    The theme name is denormalized onto each catalog row, so reports need no join to themes. An existing
    table is not overwritten.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    sets = lake.cleansed(model.SETS)
    day = archive.last_day("set_drops") or FIRST_DAY
    sets_df = dimensions.sets_dimension(
        archive.drop("set_drops", day), archive.latest_drop("theme_drops")
    )
    sets.create(sets_df, dimensions.drop_segment(day))
    return sets.read()


def dim_sets_refresh(
    spark: SparkSession,
    data_dir: str,
    older_date: date = FIRST_DAY,
    newer_date: date = date(2025, 1, 6),
    lake: Lake | None = None,
) -> DataFrame:
    """Load Sets from one day's drops, then overwrite it with those of a later day.

    This is an SCD Type 1 refresh, so no history is kept. Readers never see an empty table during the
    overwrite.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    sets = lake.cleansed(model.SETS)
    sets.create(
        build_sets_for_day(archive, older_date), dimensions.drop_segment(older_date)
    )
    sets.replace(
        build_sets_for_day(archive, newer_date), dimensions.drop_segment(newer_date)
    )
    return sets.read()


def dim_sets_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every version of each catalog set with its validity period.

    The Sets dimension holds only current values. This SCD Type 2 table supports point-in-time lookups;
    ``valid_to`` is exclusive, and null for the current version.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    versions = lake.cleansed("SetsHistory")
    history.store_versions(versions, archive.table("set_drops"))
    return versions.read()


def dim_profile_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Load Profile from the earliest profile drop, then overwrite it with the latest.

    Accounts missing from the latest drop are removed. Null and duplicate IDs from the feed are preserved.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    profile = lake.cleansed(model.PROFILE)
    profile.create(dimensions.profile_dimension(archive.earliest_drop("profile_drops")))
    profile.replace(dimensions.profile_dimension(archive.latest_drop("profile_drops")))
    return profile.read()


def dim_profile_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write every version of each account's username and region with its validity period.

    This supports looking up an owner's region as of the purchase date. Days without a fetch do not close a
    version, and reverting to earlier values starts a new one.
    """
    versions = (lake or Lake.scratch(spark)).cleansed("ProfileHistory")
    versions.replace(
        accounts.build_profile_history(Archive(spark, data_dir).table("profile_drops"))
    )
    return versions.read()


def star_surrogate_keys(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign set and account surrogate keys from the earliest drops, then later drops, and add them to the facts.

    Keys are stable across renames and absences. A null or unknown set, owner or date maps to -1, so an inner
    join to a key table neither drops nor duplicates fact rows.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    key_tables = {
        "set_drops": keys.SurrogateKeyTable.of_sets(lake),
        "profile_drops": keys.SurrogateKeyTable.of_accounts(lake),
    }

    def assign_keys(feed: str) -> None:
        key_tables[feed].extend(archive.earliest_drop(feed))
        key_tables[feed].extend(archive.table(feed))

    run_concurrently(spark, [partial(assign_keys, feed) for feed in key_tables])
    fact = lake.cleansed("KeyedOwnedSets")
    fact.replace(
        keys.with_surrogate_keys(archive.table("owned_facts"), *key_tables.values())
    )
    return fact.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Date dimension that covers every fact date.

    The range has no gaps, so reports can show days without purchases and no fact falls outside the
    dimension.
    """
    return dimensions.date_dimension_covering(
        Archive(spark, data_dir).table("owned_facts"), "owned_date"
    )


def flatten_owned_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pages of all days into one row per listed set.

    The feed nests sets inside pages, where they cannot be joined. Null and duplicate elements are kept, each
    with its ``position`` on the page.
    """
    return pages.explode_results(
        Archive(spark, data_dir).table("owned_pages"),
        "page_id",
        "drop_date",
        "user_id",
        set_num="set.set_num",
        quantity="quantity",
    )


def fact_add_columns(
    spark: SparkSession,
    data_dir: str,
    load_date: date = FIRST_DAY,
    lake: Lake | None = None,
) -> DataFrame:
    """Evolve the schema of a fact table holding only one day's set numbers, then append the archived facts.

    No existing file is rewritten: older rows return null for owner, date and price.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    fact = lake.cleansed(model.OWNED_SETS)
    fact.create(pages.explode_set_numbers(archive.drop("owned_pages", load_date)))
    fact.add_columns(facts.DETAIL_COLUMNS)
    fact.append(facts.from_archived(archive.table("owned_facts")), "archived")
    return fact.read()


def fact_merge_insert_only(
    spark: SparkSession,
    data_dir: str,
    load_dates: Sequence[date] = (FIRST_DAY, date(2025, 1, 3)),
    lake: Lake | None = None,
) -> DataFrame:
    """Merge each day's listed sets into the archived facts on set number, one day at a time.

    Existing rows may hold manually entered prices, so they are never updated. New rows get their load
    date, the placeholder price and a null owner.
    """
    archive = Archive(spark, data_dir)
    fact = restore_fact(archive, lake or Lake.scratch(spark))
    for day in load_dates:
        facts.insert_new_sets(
            fact,
            pages.explode_set_numbers(archive.drop("owned_pages", day)),
            day,
            f"load-{day}",
        )
    return fact.read()


def fact_fill_profile(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Assign all archived facts to the owner in the latest profile.

    The single-owner feed does not identify its owner. The owner is set to null if there is no profile,
    and the job fails if there is more than one.
    """
    archive = Archive(spark, data_dir)
    fact = restore_fact(archive, lake or Lake.scratch(spark))
    facts.assign_owner(fact, facts.get_sole_owner(archive.latest_drop("owner_profile")))
    return fact.read()


def fact_price_upsert(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert owner-entered dates and prices into the archived facts.

    The latest entry per owner and set is applied, and null fields keep the existing value.
    Entries with a null key or a negative price are quarantined.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    fact = restore_fact(archive, lake)
    facts.apply_price_entries(
        fact, archive.table("price_entries"), lake.quarantine("PriceEntries")
    )
    return fact.read()


def fact_sync_disposals(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Sync the archived facts with the owners' current lists.

    Daily loads are insert-only, so they never remove disposed sets. A set is deleted only if it appeared in
    an earlier complete pull and is absent from the latest complete pull of each of the owner's lists.
    """
    archive = Archive(spark, data_dir)
    fact = restore_fact(archive, lake or Lake.scratch(spark))
    facts.sync_with_lists(fact, archive.table("owned_pages"))
    return fact.read()


def owned_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to each owner's lists between consecutive complete pulls.

    Converts the feed's full snapshots into change events: ``added``, ``removed`` or ``quantity``.
    Incomplete pulls are skipped because their missing rows would look like removals.
    """
    return pages.detect_list_changes(Archive(spark, data_dir).table("owned_pages"))


def sets_drop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets added, removed or changed in each catalog drop.

    A refresh of Sets keeps no record of these changes. ``changed_columns`` lists the columns that differ
    from the previous drop.
    """
    return history.detect_catalog_changes(Archive(spark, data_dir).table("set_drops"))


def owned_sets_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owned set with its catalog attributes as of the date its owner first listed it.

    The point-in-time join excludes later catalog corrections. The catalog columns are null if the set was
    not yet in the catalog.
    """
    archive = Archive(spark, data_dir)
    return history.sets_as_first_listed(
        archive.table("owned_pages"), archive.table("set_drops")
    )


def late_catalog_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets that owners listed before they appeared in the catalog.

    Their facts have no matching row in Sets. ``status`` indicates whether the catalog row has since arrived,
    and the name from the owners' pages can serve as a placeholder until it does.
    """
    archive = Archive(spark, data_dir)
    return history.find_late_arriving_sets(
        archive.table("owned_pages"), archive.table("set_drops")
    )
