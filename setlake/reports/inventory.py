"""Reports on the parts and nested sets in set inventories. ``inventories`` holds each set's current inventory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
)

from setlake.functions.values import all_not_null, total
from setlake.operators import containment
from setlake.operators.graph import sum_path_weights, transitive_closure
from setlake.operators.joins import skew_join
from setlake.operators.materialize import (
    materialize,
    materialize_partitioned,
    materialized,
)
from setlake.operators.merge import union_by_name
from setlake.operators.ranking import rank_all, with_lag_or_lead
from setlake.operators.spreading import many_to_many_join
from setlake.session import session_settings, shuffle_width

# Target slightly under two pages per block, leaving headroom for uneven hash partitioning of owners.
OWNERS_PER_BLOCK = 2 * containment.OWNERS_PER_PAGE * 31 // 32

# Broadcast up to this many distinct part numbers to avoid shuffling all inventory lines.
MAX_BROADCAST_PARTS = 500_000

# Delete shuffle files after each query instead of waiting for GC, and send blocks to Python one pair at a time.
# Concurrent writers let a task write the partitions of several passes without sorting its rows first.
BLOCK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def compute_piece_stock(
    facts: DataFrame,
    inventories: DataFrame,
    parts: DataFrame,
    lines_per_task: int = 250_000,
) -> DataFrame:
    """Compute each owner's piece count, distinct part/color count and most common part, including spares.

    The join output is much larger than its input, so it is shuffled once, by owner, and aggregated within each
    partition. Only owners that would skew a partition, such as dealers, use multi-stage aggregation across tasks.
    """
    lines = _filter_valid_parts(parts).select(
        "inventory_id", "part_num", "color_id", "quantity"
    )
    line_counts = lines.groupBy("inventory_id").agg(count("*").alias("n_lines"))
    owned = _owned_inventories(facts, inventories.join(line_counts, "inventory_id"))
    large_owners, totals = _find_large_owners(owned, lines_per_task // 4)
    flagged = skew_join(owned, large_owners, ["profile_id"], "left")
    pieces = many_to_many_join(
        flagged, lines, "inventory_id", n_partners="n_lines"
    ).select(
        "profile_id",
        "is_large",
        "part_num",
        "color_id",
        (col("copies") * col("quantity")).alias("quantity"),
    )
    n_partitions = max(
        shuffle_width(facts.sparkSession), math.ceil(totals["n_lines"] / lines_per_task)
    )
    small_owner_pieces = pieces.filter(isnull("is_large")).repartition(
        n_partitions, "profile_id"
    )
    return union_by_name(
        [
            _aggregate_stock(small_owner_pieces),
            _aggregate_stock(pieces.filter("is_large")),
        ]
    )


def find_buildable_sets(
    facts: DataFrame,
    inventories: DataFrame,
    parts: DataFrame,
    lines_per_block: int = 2_000_000,
) -> DataFrame:
    """Count the unowned sets each owner can build, ignoring color, and find the largest. Omit owners with none.

    This is a containment join. The number of matches can grow as owners times sets, so they are counted in place
    and never materialized. Piece stocks are also larger than their source tables, so owners are processed in
    passes that each shuffle about as many lines as the catalog contains.
    """
    spark = facts.sparkSession
    with session_settings(spark, BLOCK_SETTINGS):
        catalog_metrics = Observation()
        sets = _collect_inventory_lines(parts).join(inventories, "inventory_id")
        sets = materialize(
            sets.observe(catalog_metrics, total("n_lines").alias("n_lines"))
        )
        owned = _owned_inventories(
            facts, sets.select("set_num", "inventory_id", "n_lines")
        )
        large_owners, totals = _find_large_owners(owned, lines_per_block // 32)
        n_catalog_blocks = max(
            1, math.ceil(catalog_metrics.get["n_lines"] / lines_per_block)
        )
        n_owner_blocks = math.ceil(
            max(
                1,
                totals["n_lines"] / lines_per_block,
                totals["n_owners"] / OWNERS_PER_BLOCK,
            )
        )
        n_passes = math.ceil(
            n_owner_blocks / max(n_catalog_blocks, 2 * shuffle_width(spark))
        )

        requirements = materialize(
            containment.build_requirement_blocks(
                sets.filter("n_pieces > 0"), n_catalog_blocks
            )
        )
        lines = sets.select("inventory_id", "lines")
        flagged = _assign_passes(
            skew_join(owned.drop("n_lines"), large_owners, ["profile_id"], "left"),
            n_passes,
            "is_large",
        )
        large_stocks = _assign_passes(
            _aggregate_holdings(flagged.filter("is_large"), lines), n_passes
        )

        results = []
        for pass_index in range(n_passes):
            in_pass = col("turn") == pass_index
            holdings = skew_join(
                flagged.filter(in_pass), lines, ["inventory_id"]
            ).select(
                "profile_id",
                "inventory_id",
                "copies",
                when(isnull("is_large"), col("lines")).alias("lines"),
            )
            blocks = containment.stock_blocks(
                union_by_name([holdings, large_stocks.filter(in_pass).drop("turn")]),
                math.ceil(n_owner_blocks / n_passes),
            )
            with materialized(blocks) as stocks:
                results.append(
                    materialize(
                        _summarize_by_owner(
                            containment.find_covered_sets(stocks, requirements)
                        )
                    )
                )
    return union_by_name(results)


def diff_inventory_versions(
    versions: DataFrame, parts: DataFrame, nested_sets: DataFrame
) -> DataFrame:
    """Return the parts, spares and nested sets whose quantity changed since the set's previous inventory version.

    ``versions`` contains all inventories. A null color is treated as a distinct color. A null quantity counts as
    0 for a part and 1 for a set.
    """
    set_versions = versions.dropna(subset="set_num")
    with_previous = with_lag_or_lead(
        set_versions, ["set_num"], ["version_no", "id"], col("id"), "previous_id"
    )
    diff_sides = with_previous.dropna(subset="previous_id").select(
        "set_num",
        "id",
        "previous_id",
        explode(array("id", "previous_id")).alias("inventory_id"),
    )
    kind = when(col("is_spare"), "spare").otherwise("part")
    part_items = parts.withColumnRenamed("part_num", "item_num").withColumn(
        "kind", kind
    )
    set_items = nested_sets.withColumnRenamed("set_num", "item_num").withColumn(
        "kind", lit("set")
    )
    items = union_by_name([part_items, set_items.fillna({"quantity": 1})])
    is_new = col("inventory_id") == col("id")
    return (
        skew_join(items.dropna(subset="item_num"), diff_sides, ["inventory_id"])
        .groupBy("set_num", "id", "previous_id", "kind", "item_num", "color_id")
        .agg(
            total(when(~is_new, col("quantity"))).alias("old_quantity"),
            total(when(is_new, col("quantity"))).alias("new_quantity"),
        )
        .filter("old_quantity != new_quantity")
        .withColumnRenamed("id", "inventory_id")
    )


def expand_bundles(inventories: DataFrame, nested_sets: DataFrame) -> DataFrame:
    """Recursively expand each bundle into the sets it contains, with their copy counts.

    A bundle that reaches a cycle has no finite expansion, so ``has_loop`` is true
    and ``copies`` is null.
    """
    children = nested_sets.filter(col("set_num").isNotNull()).select(
        "inventory_id",
        col("set_num").alias("end"),
        coalesce("quantity", lit(1)).alias("weight"),
    )
    edges = materialize(
        skew_join(
            children,
            inventories.withColumnRenamed("set_num", "start"),
            ["inventory_id"],
        )
    )
    closure = transitive_closure(edges)
    cycle_nodes = closure.filter("start = end").select("end")
    cyclic_bundles = (
        skew_join(closure, cycle_nodes, ["end"], "left_semi").select("start").distinct()
    )
    copies = sum_path_weights(skew_join(edges, cyclic_bundles, ["start"], "left_anti"))
    return closure.join(copies, ["start", "end"], "left").select(
        col("start").alias("bundle_num"),
        col("end").alias("set_num"),
        "depth",
        col("total").alias("copies"),
        col("total").isNull().alias("has_loop"),
    )


def _filter_valid_parts(parts: DataFrame) -> DataFrame:
    return parts.filter(col("part_num").isNotNull() & (col("quantity") > 0))


def _owned_inventories(facts: DataFrame, inventories: DataFrame) -> DataFrame:
    owned = facts.filter(all_not_null("profile_id", "set_num"))
    copies = owned.groupBy("profile_id", "set_num").agg(count("*").alias("copies"))
    return materialize(skew_join(copies, inventories, ["set_num"]).drop("set_num"))


def _find_large_owners(
    owned: DataFrame, max_lines: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return owners with more than ``max_lines`` inventory lines, and totals for all owners from the same scan."""
    metrics = Observation()
    owners = owned.groupBy("profile_id").agg(F.sum("n_lines").alias("n_lines"))
    owners = owners.observe(
        metrics, count("*").alias("n_owners"), total("n_lines").alias("n_lines")
    )
    large_owners = owners.filter(col("n_lines") > max_lines)
    return (
        materialize(large_owners.select("profile_id", lit(True).alias("is_large"))),
        metrics.get,
    )


def _assign_passes(
    df: DataFrame, n_passes: int, *extra_partition_cols: str
) -> DataFrame:
    """Hash each owner to a pass, stored in the ``turn`` column.

    With multiple passes, the result is materialized partitioned by ``turn`` so each pass reads only its own rows.
    """
    assigned = df.withColumn(
        "turn", pmod(F.hash("profile_id", lit(n_passes)), lit(n_passes))
    )
    return (
        materialize_partitioned(assigned, "turn", *extra_partition_cols)
        if n_passes > 1
        else assigned
    )


def _aggregate_stock(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pieces`` by part/color, then part, then owner. Input partitioned by owner needs no shuffle."""
    per_part_color = pieces.groupBy("profile_id", "part_num", "color_id").agg(
        F.sum("quantity").alias("quantity")
    )
    per_part = per_part_color.groupBy("profile_id", "part_num").agg(
        F.sum("quantity").alias("quantity"), count("*").alias("n_colors")
    )
    return per_part.groupBy("profile_id").agg(
        F.sum("quantity").alias("n_pieces"),
        F.sum("n_colors").alias("n_kinds"),
        min_by("part_num", struct(-col("quantity"), "part_num")).alias("top_part_num"),
        F.max("quantity").alias("top_quantity"),
    )


def _collect_inventory_lines(parts: DataFrame) -> DataFrame:
    """Return one row per inventory with its ``lines`` and required ``n_pieces``. Part IDs are assigned rarest first."""
    valid_parts = _filter_valid_parts(parts)
    usage = valid_parts.groupBy("part_num").agg(
        count("*").alias("n_uses"), lit(0).alias("catalog")
    )
    metrics = Observation()
    ranked = rank_all(usage, ["catalog"], ["n_uses", "part_num"]).observe(
        metrics, count("*").alias("n_parts")
    )
    part_ids = materialize(
        ranked.select("part_num", col("rank").cast("int").alias("part"))
    )
    if metrics.get["n_parts"] <= MAX_BROADCAST_PARTS:
        part_ids = broadcast(part_ids)
    is_spare = col("is_spare").eqNullSafe(True)
    return (
        skew_join(valid_parts, part_ids, ["part_num"])
        .groupBy("inventory_id")
        .agg(
            collect_list(
                containment.pack_inventory_line(col("part"), col("quantity"), is_spare)
            ).alias("lines"),
            count("*").alias("n_lines"),
            total(when(~is_spare, col("quantity"))).alias("n_pieces"),
        )
    )


def _aggregate_holdings(owned: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate each owner's stock into ``copies`` of single-piece lines, spreading large owners across tasks."""
    part, quantity = containment.unpack_part_and_quantity(col("line"))
    # The arrays are never empty, but plain explode would add a filter on ``lines`` and prevent shuffle reuse.
    pieces = skew_join(owned, lines, ["inventory_id"]).withColumn(
        "line", explode_outer("lines")
    )
    stock = pieces.groupBy("profile_id", part.alias("part")).agg(
        F.sum(col("copies") * quantity).alias("copies")
    )
    single_piece_line = containment.pack_inventory_line(col("part"), lit(1), lit(False))
    return stock.select("profile_id", "copies", array(single_piece_line).alias("lines"))


def _summarize_by_owner(covered_sets: DataFrame) -> DataFrame:
    return covered_sets.groupBy("profile_id").agg(
        F.sum("n_covered").alias("n_buildable"),
        min_by("set_num", struct(-col("n_pieces"), "set_num")).alias("best_set_num"),
        F.max("n_pieces").alias("best_pieces"),
    )
