"""Transformations for the owned-sets feed: flatten nested pages, extract listed sets and validate pulls.

A *pull* is one day's paginated fetch of one list. Its pages can fail, go missing or be duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from setlake.functions.values import all_not_null, total
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize
from setlake.operators.ranking import latest_per_key

PULL_KEYS = ["list_id", "drop_date"]


def explode_set_numbers(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode ``results`` into one row per element, with ``keep_columns`` and its ``set_num`` (null if missing)."""
    return pages.select(*keep_columns, explode("results.set.set_num").alias("set_num"))


def explode_results(pages: DataFrame, *keep_columns: str, **fields: str) -> DataFrame:
    """Explode ``results`` into one row per element, with its 1-based ``position``.

    Each keyword argument maps an output column name to a field path within the element.
    Zipping these fields instead of exploding whole structs enables Parquet nested column pruning.
    """
    zipped = arrays_zip(
        *(col(f"results.{path}").alias(name) for name, path in fields.items())
    )
    elements = pages.select(*keep_columns, posexplode(zipped).alias("index", "element"))
    return elements.select(
        *keep_columns, (col("index") + 1).alias("position"), "element.*"
    )


def extract_owned_pairs(pages: DataFrame, *keep_columns: str) -> DataFrame:
    """Return the ``user_id`` and ``set_num`` of each element where both are non-null."""
    return explode_set_numbers(pages, "user_id", *keep_columns).filter(
        all_not_null("user_id", "set_num")
    )


def find_invalid_elements(pages: DataFrame) -> DataFrame:
    """Return the elements with a null owner or set number, along with their page and position."""
    elements = explode_results(pages, "page_id", "user_id", set_num="set.set_num")
    return elements.filter(~all_not_null("user_id", "set_num"))


def find_first_listings(pages: DataFrame) -> DataFrame:
    """Return each distinct owner and set pair with its earliest drop date as ``first_seen``."""
    pairs = extract_owned_pairs(pages, "drop_date")
    return pairs.groupBy("user_id", "set_num").agg(
        F.min("drop_date").alias("first_seen")
    )


def n_elements() -> Column:
    """Return the size of a page's ``results`` array, or null for a failed call."""
    return array_size("results").alias("n_elements")


def prune_result_fields(pages: DataFrame) -> DataFrame:
    """Keep only ``set.set_num`` and ``quantity`` in each element, for jobs that shuffle whole pages."""
    sets = arrays_zip(col("results.set.set_num").alias("set_num"))
    return pages.withColumn(
        "results",
        arrays_zip(sets.alias("set"), col("results.quantity").alias("quantity")),
    )


def check_pull_completeness(pages: DataFrame) -> DataFrame:
    """Count each pull's calls and pages, and check its element count against the reported ``total_count``."""
    calls = pages.select(
        *PULL_KEYS, "page_no", "page_id", "total_count", n_elements()
    ).distinct()
    successful_page_id = when(col("n_elements").isNotNull(), col("page_id"))
    page_stats = calls.groupBy(*PULL_KEYS, "page_no").agg(
        count("*").alias("n_calls"),
        count_if(col("n_elements").isNull()).alias("n_failed"),
        max_by("n_elements", successful_page_id).alias("n_elements"),
        max_by("total_count", successful_page_id).alias("total_count"),
    )
    return page_stats.groupBy(*PULL_KEYS).agg(
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_failed").alias("n_failed"),
        count("n_elements").alias("n_pages"),
        total("n_elements").alias("n_elements"),
        F.max("total_count").alias("expected"),
        _is_complete().alias("is_complete"),
    )


def select_complete_pull_pages(pages: DataFrame) -> DataFrame:
    """Return the latest successful response for each page of every complete pull.

    ``previous_date`` and ``next_date`` are the dates of the list's adjacent complete pulls.
    """
    successful_pages = prune_result_fields(pages).filter(col("results").isNotNull())
    successful_pages = successful_pages.select(
        *PULL_KEYS, "page_no", "page_id", "user_id", "total_count", "results"
    )
    latest_pages = materialize(
        latest_per_key(successful_pages, [*PULL_KEYS, "page_no"], ["page_id"]).select(
            "*", n_elements()
        )
    )

    list_window = Window.partitionBy("list_id").orderBy("drop_date")
    complete_pulls = (
        latest_pages.groupBy(*PULL_KEYS)
        .agg(_is_complete().alias("is_complete"))
        .filter("is_complete")
    )
    adjacent_dates = complete_pulls.select(
        *PULL_KEYS,
        lag("drop_date").over(list_window).alias("previous_date"),
        lead("drop_date").over(list_window).alias("next_date"),
    )
    return skew_join(latest_pages, adjacent_dates, PULL_KEYS)


def compute_holdings(pages: DataFrame) -> DataFrame:
    """Return each owner and set pair from complete pulls, with ``first_seen`` and ``is_held`` (still on a list)."""
    pairs = extract_owned_pairs(
        select_complete_pull_pages(pages), "drop_date", "next_date"
    )
    return pairs.groupBy("user_id", "set_num").agg(
        F.min("drop_date").alias("first_seen"),
        bool_or(col("next_date").isNull()).alias("is_held"),
    )


def detect_list_changes(pages: DataFrame) -> DataFrame:
    """Return the sets added, removed or changed in quantity between each list's consecutive complete pulls."""
    elements = explode_results(
        select_complete_pull_pages(pages),
        *PULL_KEYS,
        "previous_date",
        "next_date",
        set_num="set.set_num",
        quantity="quantity",
    ).filter(col("set_num").isNotNull())

    # Each pull is the new side of one comparison and the old side of the next.
    def build_comparison_side(
        old_date_column: str, new_date_column: str, is_new: bool
    ) -> Column:
        dates = col(old_date_column).alias("previous_date"), col(new_date_column).alias(
            "drop_date"
        )
        return struct(*dates, lit(is_new).alias("is_new"))

    comparison_rows = elements.select(
        "list_id",
        "set_num",
        coalesce("quantity", lit(1)).alias("quantity"),
        inline(
            array(
                build_comparison_side("previous_date", "drop_date", True),
                build_comparison_side("drop_date", "next_date", False),
            )
        ),
    ).filter(all_not_null("previous_date", "drop_date"))
    quantities = comparison_rows.groupBy(*PULL_KEYS, "set_num", "previous_date").agg(
        F.sum(when(~col("is_new"), col("quantity"))).alias("old_quantity"),
        F.sum(when(col("is_new"), col("quantity"))).alias("new_quantity"),
    )
    old = col("old_quantity")
    new = col("new_quantity")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("quantity")
    )
    return quantities.filter(~old.eqNullSafe(new)).select(
        *PULL_KEYS, "set_num", "previous_date", change_type.alias("change"), old, new
    )


def _is_complete() -> Column:
    """Return an aggregate that checks whether a pull's deduplicated pages hold exactly ``total_count`` elements."""
    return total("n_elements").eqNullSafe(F.max("total_count"))
