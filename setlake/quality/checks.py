"""Data quality reports. Each pre-aggregates its inputs to counts per key before joining them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from setlake.functions.values import total
from setlake.operators.merge import union_by_name
from setlake.star import model
from setlake.star.history import TRACKED_COLUMNS

# The fact table's foreign key column for each dimension.
FOREIGN_KEYS = {model.SETS: "set_num", model.PROFILE: "Profile_ID", model.DATE: "Date"}


def check_catalog_quality(set_drops: DataFrame, theme_drops: DataFrame) -> DataFrame:
    """Count the key issues, theme issues and rows with out-of-range values in each catalog drop."""
    return (
        _count_key_issues(set_drops)
        .join(_count_theme_issues(set_drops, theme_drops), "drop_date")
        .select(
            "drop_date",
            "n_rows",
            "n_null_keys",
            "n_repeated_keys",
            "n_conflicting_keys",
            "n_no_theme",
            "n_unknown_theme",
            "n_fan_out",
            "n_bad_numbers",
        )
    )


def check_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """For each dimension, count the facts whose foreign key is null or matches zero, one or multiple rows."""
    return union_by_name(
        _count_key_matches(
            star[model.OWNED_SETS], key, star[name], model.TABLE_KEYS[name]
        ).select(lit(name).alias("dimension"), "*")
        for name, key in FOREIGN_KEYS.items()
    )


def reconcile_piece_counts(
    sets: DataFrame, inventories: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compare each set's declared piece count with its current inventory total, excluding spares."""
    piece_counts = (
        parts.filter(~col("is_spare").eqNullSafe(True))
        .groupBy("inventory_id")
        .agg(F.sum("quantity").alias("counted"))
    )
    inventory_counts = inventories.join(piece_counts, "inventory_id", "left").fillna(
        {"counted": 0}
    )
    status = (
        when(col("inventory_id").isNull(), "no_inventory")
        .when(col("declared").isNull(), "undeclared")
        .when(col("declared") == col("counted"), "match")
        .otherwise("mismatch")
    )
    declared_counts = sets.select("set_num", col("num_parts").alias("declared"))
    return declared_counts.join(inventory_counts, "set_num", "left").select(
        "set_num", "inventory_id", "declared", "counted", status.alias("status")
    )


def _count_rows_where(condition: Column) -> Column:
    return total(when(condition, col("n_rows")))


def _count_key_issues(set_drops: DataFrame) -> DataFrame:
    variants = set_drops.groupBy("drop_date", "set_num", *TRACKED_COLUMNS).agg(
        count("*").alias("n_rows")
    )
    key_counts = variants.groupBy("drop_date", "set_num").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_variants")
    )
    has_key = col("set_num").isNotNull()
    return key_counts.groupBy("drop_date").agg(
        _count_rows_where(~has_key).alias("n_null_keys"),
        count_if(has_key & (col("n_rows") > 1)).alias("n_repeated_keys"),
        count_if(has_key & (col("n_variants") > 1)).alias("n_conflicting_keys"),
    )


def _count_theme_issues(set_drops: DataFrame, theme_drops: DataFrame) -> DataFrame:
    set_counts = set_drops.groupBy("drop_date", "theme_id").agg(
        count("*").alias("n_rows"),
        count_if((col("year") < 1) | (col("num_parts") < 0)).alias("n_bad_numbers"),
    )
    theme_counts = theme_drops.groupBy("drop_date", col("id").alias("theme_id")).agg(
        count("*").alias("n_themes")
    )
    has_theme = col("theme_id").isNotNull()
    return (
        set_counts.join(theme_counts, ["drop_date", "theme_id"], "left")
        .groupBy("drop_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _count_rows_where(~has_theme).alias("n_no_theme"),
            _count_rows_where(has_theme & col("n_themes").isNull()).alias(
                "n_unknown_theme"
            ),
            _count_rows_where(col("n_themes") > 1).alias("n_fan_out"),
            F.sum("n_bad_numbers").alias("n_bad_numbers"),
        )
    )


def _count_key_matches(
    fact: DataFrame, fact_key: str, dimension: DataFrame, dimension_key: str
) -> DataFrame:
    fact_counts = fact.groupBy(col(fact_key).alias("key")).agg(
        count("*").alias("n_rows")
    )
    dimension_counts = dimension.groupBy(col(dimension_key).alias("key")).agg(
        count("*").alias("n_matches")
    )
    is_orphan = col("key").isNotNull() & col("n_matches").isNull()
    return fact_counts.join(dimension_counts, "key", "left").agg(
        _count_rows_where(col("key").isNull()).alias("n_null"),
        _count_rows_where(is_orphan).alias("n_orphan"),
        _count_rows_where(col("n_matches") == 1).alias("n_matched"),
        _count_rows_where(col("n_matches") > 1).alias("n_ambiguous"),
        count_if(is_orphan).alias("n_orphan_keys"),
    )
