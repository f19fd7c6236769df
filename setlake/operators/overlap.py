"""Exact overlap join: find item pairs that share several holders, without enumerating all pairs per holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.ranking import top_k
from setlake.operators.spreading import many_to_many_join


def find_overlapping_items(
    holdings: DataFrame, min_overlap: int, block_size: int = 256
) -> DataFrame:
    """Return all pairs ``item_a < item_b`` with at least ``min_overlap`` holders in common.

    ``holdings`` must contain distinct, non-null pairs of ``holder`` and ``item``, and is read several times.
    The result has the shared holder count in ``n_both`` and each item's holder count in ``n_a`` and ``n_b``.

    This uses the prefix filter for set similarity joins (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    Each item's ``min_overlap - 1`` largest holders form its suffix, and the rest its prefix. A qualifying
    pair must share a holder in both prefixes, so candidates come from the prefixes alone, and a holder
    of half the catalog generates none. The suffix holders are then verified by lookup.
    """
    pairs = _generate_candidate_pairs(
        *_prefix_filter_holdings(holdings, min_overlap), block_size
    )

    # Shared holders below the lower of the two cutoffs are already counted. Any other is in the
    # suffix of the item with that cutoff, and counts if it also holds the other item.
    a_has_lower_cutoff = col("a.cut") <= col("b.cut")
    pairs = pairs.select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        "n_both",
        col("a.n_holders").alias("n_a"),
        col("b.n_holders").alias("n_b"),
        when(a_has_lower_cutoff, col("a.set_aside"))
        .otherwise(col("b.set_aside"))
        .alias("set_aside"),
        when(a_has_lower_cutoff, col("b.item")).otherwise(col("a.item")).alias("item"),
    )
    holdings_lookup = holdings.withColumn("found", lit(1))
    for i in range(min_overlap - 1):
        probes = pairs.withColumn("holder", col("set_aside")[i])
        remaining_lookups = min_overlap - 2 - i
        pairs = (
            skew_join(probes, holdings_lookup, ["holder", "item"], "left")
            .withColumn("n_both", col("n_both") + coalesce("found", lit(0)))
            .filter(col("n_both") + remaining_lookups >= min_overlap)
            .drop("holder", "found")
        )
    return pairs.select("item_a", "item_b", "n_both", "n_a", "n_b")


def _prefix_filter_holdings(
    holdings: DataFrame, min_overlap: int
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix holdings, and each item with its cutoff (``cut``) and suffix holders (``set_aside``)."""
    if min_overlap < 2:
        raise ValueError("min_shared must be at least 2")
    holder_sizes = holdings.groupBy("holder").agg(count("*").alias("size"))
    weighted = skew_join(holdings, holder_sizes, ["holder"]).withColumn(
        "weight", struct("size", "holder")
    )
    suffixes = top_k(
        weighted, ["item"], [desc("size"), desc("holder")], min_overlap - 1
    )
    cutoffs = suffixes.groupBy("item").agg(
        F.min("weight").alias("cut"),
        sort_array(collect_list("holder")).alias("set_aside"),
    )
    items = materialize(
        cutoffs.join(
            holdings.groupBy("item").agg(count("*").alias("n_holders")), "item"
        )
    )
    prefixes = skew_join(holdings, items, ["item"]).filter(
        ~array_contains("set_aside", col("holder"))
    )
    return materialize(prefixes.select("holder", "item")), items


def _generate_candidate_pairs(
    prefixes: DataFrame, items: DataFrame, block_size: int
) -> DataFrame:
    """Return item pairs ``a`` and ``b`` with their number of shared prefix holders in ``n_both``.

    Pairs are generated and counted on the two IDs alone. Item metadata, including suffixes, is joined afterwards.
    """
    left, right = (
        prefixes.withColumnRenamed("item", name) for name in ("item_a", "item_b")
    )
    cooccurrences = many_to_many_join(left, right, "holder", block_size).filter(
        "item_a < item_b"
    )
    pairs = cooccurrences.groupBy("item_a", "item_b").agg(count("*").alias("n_both"))
    for side in ("a", "b"):
        item_metadata = items.select(
            col("item").alias(f"item_{side}"), struct("*").alias(side)
        )
        pairs = skew_join(pairs, item_metadata, [f"item_{side}"])
    return pairs
