"""Reports on the theme hierarchy, which may contain missing parents or cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from setlake.functions.values import sum_money, positive_or_null, total
from setlake.operators.graph import transitive_closure
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.merge import union_by_name

PATH_SEPARATOR = " > "
UNNAMED = "?"


def find_ancestors(themes: DataFrame) -> DataFrame:
    """Return distinct (``theme_id``, ``ancestor_id``) pairs, including each theme with itself at ``depth`` 0."""
    edges = themes.select(
        col("theme_id").alias("start"), col("parent_id").alias("end")
    ).dropna()
    ancestors = (
        transitive_closure(edges)
        .filter("start != end")
        .toDF("theme_id", "ancestor_id", "depth")
    )
    return ancestors.union(themes.select("theme_id", "theme_id", lit(0)))


def build_hierarchy(themes: DataFrame) -> DataFrame:
    """Resolve each theme's root, depth and path, or flag it as ``orphan`` (missing ancestor) or ``loop`` (cycle)."""
    themes = materialize(themes)
    ancestors = themes.select(
        col("theme_id").alias("ancestor_id"),
        coalesce("name", lit(UNNAMED)).alias("name"),
        col("parent_id").isNull().alias("is_top"),
    )
    has_root = bool_or("is_top")
    status = (
        when(has_root, "ok")
        .when(bool_or(col("is_top").isNull()), "orphan")
        .otherwise("loop")
    )
    # Each theme collects only its own ancestors, so the list size is bounded by its path length.
    path_names = sort_array(collect_list(struct("depth", "name")), asc=False)["name"]
    return (
        skew_join(find_ancestors(themes), ancestors, ["ancestor_id"], "left")
        .groupBy("theme_id")
        .agg(
            status.alias("status"),
            when(has_root, max_by("ancestor_id", "depth")).alias("root_id"),
            when(has_root, F.max("depth")).alias("depth"),
            when(has_root, array_join(path_names, PATH_SEPARATOR)).alias("path"),
        )
    )


def compute_subtree_totals(
    themes: DataFrame, sets: DataFrame, facts: DataFrame
) -> DataFrame:
    """Aggregate theme, set, fact row and owner counts and spending over each theme and its descendants."""
    themes = materialize(themes)
    owner_totals = (
        skew_join(facts, sets.select("set_num", "theme_id"), ["set_num"])
        .groupBy("theme_id", "profile_id")
        .agg(
            count("*").alias("n_rows"), F.sum(positive_or_null("price")).alias("spent")
        )
    )
    direct_totals = union_by_name(
        [
            owner_totals,
            sets.groupBy("theme_id").agg(count("*").alias("n_sets")),
            themes.select("theme_id", lit(1).alias("n_themes")),
        ]
    )
    known_themes = themes.select(col("theme_id").alias("ancestor_id"))
    subtrees = skew_join(
        find_ancestors(themes), known_themes, ["ancestor_id"], "left_semi"
    )
    return (
        skew_join(direct_totals, subtrees, ["theme_id"])
        .groupBy(col("ancestor_id").alias("theme_id"))
        .agg(
            total("n_themes").alias("n_themes"),
            total("n_sets").alias("n_sets"),
            total("n_rows").alias("n_rows"),
            count_distinct("profile_id").alias("n_owners"),
            sum_money("spent").alias("spent"),
        )
    )
