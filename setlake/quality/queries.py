"""Run data quality checks on an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlake.quality import checks, repairs
from setlake.sources.archive import Archive
from setlake.star import dimensions, facts, model, pages
from setlake.star.current import current_inventories, current_sets


def sets_drop_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in each day's catalog drop.

    Loads copy the catalog as is, so duplicate keys and duplicate themes would cause join fan-out in every
    report. A row can count toward multiple issues.
    """
    archive = Archive(spark, data_dir)
    return checks.check_catalog_quality(
        archive.table("set_drops"), archive.table("theme_drops")
    )


def owned_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated fetch of an owner's list is complete.

    A fetch is complete if the item count of its deduplicated pages matches the reported total.
    Incomplete fetches should be retried.
    """
    return pages.check_pull_completeness(Archive(spark, data_dir).table("owned_pages"))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the archived facts against dimensions built from the latest drops.

    The star schema's keys are not enforced. An inner join would drop facts with null or orphan keys and
    duplicate those with ambiguous keys.
    """
    archive = Archive(spark, data_dir)
    latest = archive.latest_drop
    return checks.check_foreign_keys(
        {
            model.SETS: dimensions.sets_dimension(
                latest("set_drops"), latest("theme_drops")
            ),
            model.PROFILE: dimensions.profile_dimension(latest("profile_drops")),
            model.DATE: dimensions.date_dimension(spark),
            model.OWNED_SETS: facts.from_archived(archive.table("owned_facts")),
        }
    )


def set_piece_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each catalog set's declared piece count with its inventory.

    The two come from different files. Spare pieces and nested sets are not counted.
    """
    archive = Archive(spark, data_dir)
    return checks.reconcile_piece_counts(
        current_sets(archive),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )


def set_number_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for set numbers in the facts that are missing from the catalog.

    Many differ from a catalog number only by letter case, an extra space or a missing version suffix.
    """
    archive = Archive(spark, data_dir)
    return repairs.suggest_set_numbers(
        archive.table("owned_facts"), current_sets(archive)
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    """Return the facts whose price is at least ``factor`` times above or below the set's median price.

    A few prices entered without a decimal point are enough to distort every spending total.
    """
    return repairs.find_price_outliers(
        Archive(spark, data_dir).table("owned_facts"), factor
    )
