"""Report entry points that run against an archive directory using its latest catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlake.reports import inventory, owners, sales, sketches, themes
from setlake.sources.archive import Archive
from setlake.sources.lake import Lake
from setlake.star.current import (
    current_inventories,
    current_profiles,
    current_sets,
    current_themes,
)


def owned_sets_wide(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write the star schema as a denormalized reporting table.

    Intended for tools that cannot join. Each dimension is deduplicated by key first, so the output has
    exactly one row per fact.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    wide_table = lake.cleansed("OwnedSetsWide")
    wide_table.replace(
        sales.denormalize_facts(
            archive.table("owned_facts"),
            current_sets(archive),
            current_themes(archive),
            current_profiles(archive),
        )
    )
    return wide_table.read()


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and spending by theme, year and month.

    ``level`` distinguishes subtotals from groups with a null theme or date. Only positive prices count as
    spending, and buyer counts are not additive across levels.
    """
    archive = Archive(spark, data_dir)
    return sales.spending_rollup(
        archive.table("owned_facts"), current_sets(archive), current_themes(archive)
    )


def top_sets_per_theme(
    spark: SparkSession, data_dir: str, per_theme: int = 5
) -> DataFrame:
    """Return the most widely owned sets in each theme.

    Counts distinct owners rather than copies, so a dealer's stock does not dominate the ranking.
    """
    archive = Archive(spark, data_dir)
    return sales.most_owned_sets(
        archive.table("owned_facts"), current_sets(archive), per_theme
    )


def sets_owned_together(
    spark: SparkSession, data_dir: str, min_owners: int = 3
) -> DataFrame:
    """Return pairs of sets with at least ``min_owners`` owners in common, along with their lift.

    A lift above 1 means that the two are owned together more often than their popularity alone would
    explain.
    """
    return sales.co_owned_sets(
        Archive(spark, data_dir).table("owned_facts"), min_owners
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's collection size, piece count, spending and top theme.

    Every copy is counted. Sets missing from the catalog contribute to size and spending, but have no piece
    count or theme.
    """
    archive = Archive(spark, data_dir)
    return owners.summarize_collections(
        archive.table("owned_facts"), current_sets(archive)
    )


def collection_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth of each owner's collection.

    Months without purchases are included, so that running totals can be charted or summed over owners
    for any month.
    """
    return owners.compute_monthly_growth(Archive(spark, data_dir).table("owned_facts"))


def theme_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's completion ratio per theme and suggest the next set to buy.

    ``next_set_num`` is the newest set in the theme that the owner is missing, or null if the theme is
    complete.
    """
    archive = Archive(spark, data_dir)
    return owners.compute_theme_completion(
        archive.table("owned_facts"), current_sets(archive)
    )


def owner_piece_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pieces available to each owner across all their sets.

    ``n_kinds`` counts distinct part/color combinations. Each copy of a set contributes the pieces in
    its current inventory.
    """
    archive = Archive(spark, data_dir)
    return inventory.compute_piece_stock(
        archive.table("owned_facts"),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )


def buildable_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unowned sets each owner could build from their pieces, and find the largest.

    Colors are ignored, spares count toward stock but not requirements, and each set is evaluated independently.
    Owners with no buildable sets are omitted.
    """
    archive = Archive(spark, data_dir)
    return inventory.find_buildable_sets(
        archive.table("owned_facts"),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )


def inventory_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additions, removals and quantity changes between consecutive versions of each set's inventory.

    Shows which pieces earlier copies are missing. A quantity of 0 means the item is absent from that version.
    """
    archive = Archive(spark, data_dir)
    return inventory.diff_inventory_versions(
        *map(archive.table, ("inventories", "inventory_parts", "inventory_sets"))
    )


def bundle_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively expand each bundle into the sets it contains.

    Bundles can be nested, so ``copies`` multiplies quantities along each path and sums over paths. It is null
    for a bundle that reaches a cycle.
    """
    archive = Archive(spark, data_dir)
    return inventory.expand_bundles(
        current_inventories(archive), archive.table("inventory_sets")
    )


def theme_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each theme's position in the hierarchy.

    Valid themes get a root, depth and path of names. The status is ``orphan`` if an ancestor is missing,
    or ``loop`` if the parent chain contains a cycle.
    """
    return themes.build_hierarchy(current_themes(Archive(spark, data_dir)))


def theme_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sets, owners and spending through the theme hierarchy.

    Each theme's totals include all its descendants. An owner is counted once per subtree, regardless of how
    many of its themes they collect.
    """
    archive = Archive(spark, data_dir)
    return themes.compute_subtree_totals(
        current_themes(archive), current_sets(archive), archive.table("owned_facts")
    )


def approx_owners_per_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that list sets in each theme.

    Uses a fixed-size HyperLogLog sketch per theme instead of an exact distinct count, with about 1% error.
    """
    archive = Archive(spark, data_dir)
    return sketches.estimate_owners_per_theme(
        archive.table("owned_pages"), current_sets(archive)
    )


def approx_daily_reach(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write one sketch per day and estimate fact table growth from the stored sketches alone.

    The fact table has about one row per owner and set, so ``approx_to_date`` estimates its size without
    rescanning historical pages.
    """
    archive = Archive(spark, data_dir)
    lake = lake or Lake.scratch(spark)
    sketch_table = lake.cleansed("DailyPairSketches")
    sketch_table.replace(
        sketches.build_daily_pair_sketches(archive.table("owned_pages"))
    )
    return sketches.estimate_reach(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the prices paid in each theme.

    Unlike means, quantiles are robust to outliers such as mistyped prices. Each quantile is an observed price.
    """
    archive = Archive(spark, data_dir)
    return sketches.estimate_price_quantiles(
        archive.table("owned_facts"), current_sets(archive)
    )


def approx_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets that each account for at least 0.5% of all listings.

    These best sellers are also the hot keys that skew joins. They are found in one pass, without shuffling by set.
    """
    return sketches.find_frequent_sets(
        Archive(spark, data_dir).table("owned_pages"), min_share=0.005, slack=0.001
    )
