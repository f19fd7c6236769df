"""Approximate aggregations using sketches: fixed-size summaries that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from setlake.operators.joins import skew_join
from setlake.star.pages import explode_set_numbers, extract_owned_pairs

# 2**14 HyperLogLog buckets: a standard error of about 0.8% in 8 KiB.
HLL_LOG_BUCKETS = 14

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# With this many counters, the error in a frequent item's count is below 0.03% of the total item count.
FREQUENT_ITEM_COUNTERS = 10_000


def estimate_owners_per_theme(pages: DataFrame, sets: DataFrame) -> DataFrame:
    """Estimate the number of distinct accounts and distinct listed sets per theme."""
    themed_sets = sets.filter(col("theme_id").isNotNull()).select("set_num", "theme_id")
    return (
        skew_join(extract_owned_pairs(pages), themed_sets, ["set_num"])
        .groupBy("theme_id")
        .agg(
            hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_owners"),
            hll_sketch_estimate(_distinct_sketch("set_num")).alias("approx_sets"),
        )
    )


def build_daily_pair_sketches(pages: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct (owner, set) pairs listed on each day."""
    pairs = extract_owned_pairs(pages, "drop_date")
    return pairs.groupBy("drop_date").agg(
        _distinct_sketch("user_id", "set_num").alias("sketch")
    )


def estimate_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct pair counts. The unpartitioned window has only one row per day."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("drop_date"))
    return daily_sketches.select(
        "drop_date",
        hll_sketch_estimate("sketch").alias("approx_day"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_to_date"),
    )


def estimate_price_quantiles(facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Estimate quantiles of positive prices per theme. Sets without a theme form one group."""
    purchases = skew_join(
        facts.filter("price > 0"),
        sets.select("set_num", "theme_id"),
        ["set_num"],
        "left",
    )
    quantiles = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return purchases.groupBy("theme_id").agg(
        count("*").alias("n_prices"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_sets(pages: DataFrame, min_share: float, slack: float) -> DataFrame:
    """Find all sets with at least ``min_share`` of listings. False positives are within ``slack`` of that threshold."""
    max_candidates = math.ceil(1 / (min_share - slack))
    top_sets = call_function(
        "approx_top_k", col("set_num"), lit(max_candidates), lit(FREQUENT_ITEM_COUNTERS)
    )
    summary = (
        explode_set_numbers(pages)
        .dropna()
        .agg(top_sets.alias("top"), count("*").alias("n_listed"))
    )
    return (
        summary.select("n_listed", inline("top").alias("set_num", "approx_count"))
        .filter(col("approx_count") >= col("n_listed") * (min_share - slack / 2))
        .drop("n_listed")
    )


def _distinct_sketch(*cols: str) -> Column:
    # Hash first to support composite keys and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(xxhash64(*cols), HLL_LOG_BUCKETS)
