"""Per-owner reports. Multi-stage aggregation keeps a large dealer's rows from overloading a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lead,
    lit,
    make_ym_interval,
    min_by,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from setlake.functions.values import (
    MONEY_TOTAL_TYPE,
    all_not_null,
    sum_money,
    positive_or_null,
    total,
)
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.ranking import rank_all


def summarize_collections(facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Summarize each owner's row, set and piece counts, spending, date range and most collected theme."""
    date_range_aggs = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    per_set = (
        facts.filter(col("profile_id").isNotNull())
        .groupBy("profile_id", "set_num")
        .agg(
            count("*").alias("n_rows"),
            F.sum(positive_or_null("price")).alias("spent"),
            F.min("owned_date").alias("first_date"),
            F.max("owned_date").alias("last_date"),
        )
    )
    per_theme = (
        skew_join(
            per_set,
            sets.select("set_num", "theme_id", "num_parts"),
            ["set_num"],
            "left",
        )
        .groupBy("profile_id", "theme_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("set_num").alias("n_sets"),
            F.sum(col("n_rows") * positive_or_null("num_parts")).alias("n_pieces"),
            F.sum("spent").alias("spent"),
            *date_range_aggs,
        )
    )
    theme_sort_key = when(
        col("theme_id").isNotNull(), struct(-col("n_rows"), "theme_id")
    )
    return per_theme.groupBy("profile_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_sets").alias("n_sets"),
        total("n_pieces").alias("n_pieces"),
        sum_money("spent").alias("spent"),
        *date_range_aggs,
        min_by("theme_id", theme_sort_key).alias("top_theme_id"),
    )


def compute_monthly_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly additions and running totals from each owner's first month to the latest month of any owner."""
    active_months = (
        facts.filter(all_not_null("profile_id", "owned_date"))
        .groupBy("profile_id", trunc("owned_date", "month").alias("month"))
        .agg(
            count("*").alias("n_added"),
            sum_money(positive_or_null("price")).alias("spent"),
        )
    )
    # The window runs on one row per owner and active month. Totals are then forward-filled into inactive months.
    owner_window = Window.partitionBy("profile_id").orderBy("month")
    running_totals = active_months.withColumns(
        {
            "n_total": F.sum("n_added").over(owner_window),
            "spent_total": F.sum("spent").over(owner_window).cast(MONEY_TOTAL_TYPE),
            "until": add_months(lead("month").over(owner_window), -1),
        }
    ).withColumn(
        "until", coalesce("until", active_months.select(F.max("month")).scalar())
    )
    months = sequence("month", "until", make_ym_interval(months=lit(1)))
    is_active = col("month_start") == col("month")
    return running_totals.withColumn("month_start", explode(months)).select(
        "profile_id",
        "month_start",
        when(is_active, col("n_added")).otherwise(0).alias("n_added"),
        when(is_active, col("spent"))
        .otherwise(0)
        .cast(MONEY_TOTAL_TYPE)
        .alias("spent"),
        "n_total",
        "spent_total",
    )


def compute_theme_completion(facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the completion ratio and newest missing set for each owner and theme.

    Each theme's sets are ranked once, newest first. An owner's first missing rank is either 1 or directly
    follows an owned rank, which avoids joining owners to every set in their themes.
    """
    themed_sets = sets.filter(col("theme_id").isNotNull()).select(
        "set_num", "theme_id", "year"
    )
    ranked = materialize(
        rank_all(themed_sets, ["theme_id"], [desc_nulls_last("year"), "set_num"]).drop(
            "year"
        )
    )
    owned = skew_join(facts.filter(col("profile_id").isNotNull()), ranked, ["set_num"])

    current_and_next_rank = posexplode(array("rank", col("rank") + 1)).alias(
        "offset", "rank"
    )
    candidate_ranks = (
        owned.select("profile_id", "theme_id", current_and_next_rank)
        .groupBy("profile_id", "theme_id", "rank")
        .agg((F.min("offset") == 0).alias("is_owned"))
    )
    first_missing_rank = when(F.min("rank") > 1, 1).otherwise(
        F.min(when(~col("is_owned"), col("rank")))
    )
    progress = candidate_ranks.groupBy("profile_id", "theme_id").agg(
        count_if("is_owned").alias("n_owned"), first_missing_rank.alias("rank")
    )

    theme_sizes = ranked.groupBy("theme_id").agg(count("*").alias("n_in_theme"))
    progress_with_sizes = skew_join(progress, theme_sizes, ["theme_id"])
    return skew_join(progress_with_sizes, ranked, ["theme_id", "rank"], "left").select(
        "profile_id",
        "theme_id",
        "n_owned",
        "n_in_theme",
        (col("n_owned") / col("n_in_theme")).alias("share"),
        col("set_num").alias("next_set_num"),
    )
