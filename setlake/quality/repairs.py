"""Detect data entry errors in the facts and suggest corrections. No data is modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    log,
    lower,
    posexplode,
    regexp_replace,
    trim,
    when,
)

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.ranking import top_k

# A set number ends with a version suffix, such as the "-1" in "007-1".
VERSION_SUFFIX = r"-[0-9]+\z"

# Minimum number of prices for a meaningful median: with only two, either could be the outlier.
MIN_PRICES = 3

# Approximate relative width of each log-scale price band. About 2,300 bands cover all possible prices.
PRICE_BAND_WIDTH = 0.01


def suggest_set_numbers(facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set number in the facts but not in the catalog, with its ``fault`` and a suggested correction.

    The fault is ``miswritten`` if it matches one catalog number after trimming and lowercasing, else
    ``cut_short`` if it matches one with the version suffix removed. It is ``ambiguous`` if several match
    equally well and ``unknown`` if none does; those two get no suggestion.
    """
    normalized = lower(trim("set_num"))
    match_keys = array(normalized, regexp_replace(normalized, VERSION_SUFFIX, ""))
    candidates = (
        sets.select("set_num", posexplode(match_keys).alias("form", "spelling"))
        .groupBy("spelling", "form")
        .agg(count("*").alias("n_fitting"), F.min("set_num").alias("fitting"))
    )
    fact_counts = (
        facts.filter(col("set_num").isNotNull())
        .groupBy("set_num")
        .agg(count("*").alias("n_rows"))
    )
    orphans = fact_counts.join(sets, "set_num", "left_anti").withColumn(
        "spelling", normalized
    )
    error_type = (
        when(col("n_fitting").isNull(), "unknown")
        .when(col("n_fitting") > 1, "ambiguous")
        .when(col("form") == 0, "miswritten")
        .otherwise("cut_short")
    )
    suggestion = when(col("n_fitting") == 1, col("fitting"))
    return orphans.join(
        top_k(candidates, ["spelling"], ["form"], 1), "spelling", "left"
    ).select(
        "set_num",
        "n_rows",
        error_type.alias("fault"),
        suggestion.alias("suggested_set_num"),
    )


def find_price_outliers(facts: DataFrame, factor: int) -> DataFrame:
    """Return the facts whose positive price is at least ``factor`` times above or below their set's median.

    These prices usually have a missing decimal point. The median is exact (the lower median for even counts).
    A histogram of price bands locates the band containing it, and only that band's prices are sorted. This
    avoids skew: no single task receives all the rows or all the distinct prices of a popular set.
    """
    priced_facts = facts.filter(col("set_num").isNotNull() & (col("price") > 0))
    price_counts = materialize(
        priced_facts.groupBy("set_num", "price")
        .agg(count("*").alias("n"))
        .withColumn("band", floor(log("price") / PRICE_BAND_WIDTH))
    )
    band_counts = price_counts.groupBy("set_num", "band").agg(F.sum("n").alias("n"))
    with_totals = band_counts.withColumn(
        "n_prices", F.sum("n").over(Window.partitionBy("set_num"))
    )
    with_median_rank = with_totals.filter(col("n_prices") >= MIN_PRICES).withColumn(
        "place", expr("(n_prices + 1) DIV 2")
    )
    median_band = skew_join(
        price_counts, _select_at_rank(with_median_rank, "band"), ["set_num", "band"]
    )
    medians = _select_at_rank(median_band, "price").select(
        "set_num", col("price").alias("median_price"), "n_prices"
    )
    price = col("price")
    median = col("median_price")
    return skew_join(priced_facts, medians, ["set_num"]).filter(
        (price >= median * factor) | (price * factor <= median)
    )


def _select_at_rank(counts: DataFrame, order_col: str) -> DataFrame:
    """Select each set's bucket of ``n`` prices that contains rank ``place``, and make the rank relative to it."""
    offset = F.sum("n").over(Window.partitionBy("set_num").orderBy(order_col)) - col(
        "n"
    )
    return (
        counts.withColumn("place", col("place") - offset)
        .filter(col("place").between(1, col("n")))
        .drop("n")
    )
