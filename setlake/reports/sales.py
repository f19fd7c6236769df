"""Sales reports: the denormalized reporting table, spending, best sellers and co-owned sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    month,
    when,
    year,
)

from setlake.functions.values import all_not_null, sum_money, positive_or_null, total
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.merge import union_by_name
from setlake.operators.overlap import find_overlapping_items
from setlake.operators.ranking import top_k
from setlake.star.facts import fact_columns


def denormalize_facts(
    facts: DataFrame, sets: DataFrame, themes: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return exactly one row per fact, enriched with set, theme, owner and calendar attributes where available."""
    owners = profiles.select(
        col("user_id").alias("profile_id"), "username", "home_region"
    )
    enriched = skew_join(facts, _with_theme_name(sets, themes), ["set_num"], "left")
    return skew_join(enriched, owners, ["profile_id"], "left").select(
        *fact_columns(col("profile_id"), col("owned_date"), col("price")),
        col("name").alias("SetName"),
        col("year").alias("CreationYear"),
        col("num_parts").alias("NumberOfParts"),
        col("theme").alias("Theme"),
        "username",
        "home_region",
        year("owned_date").alias("Year"),
        month("owned_date").alias("Month"),
    )


def spending_rollup(facts: DataFrame, sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Roll up row counts, buyers and spending by theme name, year and month. ``level`` names each row's grain."""
    theme_lookup = _with_theme_name(sets, themes).select("set_num", "theme")
    group_cols = ["theme", "year", "month"]
    per_owner = (
        skew_join(facts, theme_lookup, ["set_num"], "left")
        .withColumns({"year": year("owned_date"), "month": month("owned_date")})
        .groupBy(*group_cols, "profile_id")
        .agg(
            count("*").alias("n_rows"),
            count(positive_or_null("price")).alias("n_priced"),
            F.sum(positive_or_null("price")).alias("spent"),
        )
    )
    # A rollup over empty input has no grand total, so add a zero-count placeholder row to guarantee one.
    placeholder = facts.sparkSession.range(1, numPartitions=1).select(
        lit(0).cast("bigint").alias("n_rows")
    )
    level = (
        when(grouping("theme") == 1, "total")
        .when(grouping("year") == 1, "theme")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    measures = {
        "n_rows": F.sum("n_rows"),
        "n_owners": count_distinct("profile_id"),
        "n_priced": total("n_priced"),
        "spent": sum_money("spent"),
    }
    return (
        union_by_name([per_owner, placeholder])
        .rollup(*group_cols)
        .agg(
            level.alias("level"), *(expr.alias(name) for name, expr in measures.items())
        )
        .select("level", *group_cols, *measures)
        .filter("n_rows > 0 OR level = 'total'")
    )


def most_owned_sets(facts: DataFrame, sets: DataFrame, per_theme: int) -> DataFrame:
    """Return the top sets in each theme by distinct owner count, breaking ties by lowest set number."""
    owner_counts = (
        facts.filter(all_not_null("profile_id", "set_num"))
        .groupBy("set_num")
        .agg(count_distinct("profile_id").alias("n_owners"))
    )
    owned_sets = sets.filter(col("theme_id").isNotNull()).join(owner_counts, "set_num")
    top_sets = top_k(owned_sets, ["theme_id"], [desc("n_owners"), "set_num"], per_theme)
    return top_sets.select("theme_id", "rank", "set_num", "name", "n_owners")


def co_owned_sets(facts: DataFrame, min_owners: int) -> DataFrame:
    """Return pairs of sets with at least ``min_owners`` owners in common, along with their lift."""
    holdings = facts.select(
        col("profile_id").alias("holder"), col("set_num").alias("item")
    )
    holdings = materialize(holdings.filter(all_not_null("holder", "item")).distinct())
    n_owners = holdings.select(count_distinct("holder")).scalar()
    lift = (
        col("n_both").cast("double")
        * n_owners
        / (col("n_a").cast("double") * col("n_b"))
    )
    pairs = find_overlapping_items(holdings, min_owners)
    return pairs.withColumnsRenamed({"item_a": "set_a", "item_b": "set_b"}).withColumn(
        "lift", lift
    )


def _with_theme_name(sets: DataFrame, themes: DataFrame) -> DataFrame:
    return skew_join(
        sets,
        themes.select("theme_id", col("name").alias("theme")),
        ["theme_id"],
        "left",
    )
