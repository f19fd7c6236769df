"""Test sketch-based estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, struct, when

from setlake.reports import queries, sketches
from setlake.sources.archive import Archive
from setlake.star.current import current_sets


@pytest.fixture(params=["sample", "messy", "empty"])
def archive(request, spark, data_root, messy_dir, empty_dir):
    return Archive(
        spark,
        {"sample": str(data_root / "sf0.01"), "messy": messy_dir, "empty": empty_dir}[
            request.param
        ],
    )


def get_listed_sets(archive):
    """Return (drop_date, user_id, set_num) for every page result with a non-null set number."""
    return [
        (page.drop_date, page.user_id, element.set.set_num)
        for page in archive.table("owned_pages").collect()
        for element in page.results or []
        if element is not None
        and element.set is not None
        and element.set.set_num is not None
    ]


def get_theme_ids_by_set(archive):
    return dict(current_sets(archive).select("set_num", "theme_id").collect())


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_owner_and_set_counts_per_theme_are_within_tolerance(spark, archive):
    theme_ids_by_set = get_theme_ids_by_set(archive)
    pairs = defaultdict(list)
    for _, owner, set_num in get_listed_sets(archive):
        if owner is not None and theme_ids_by_set.get(set_num) is not None:
            pairs[theme_ids_by_set[set_num]].append((owner, set_num))
    estimates = {
        theme: counts
        for theme, *counts in queries.approx_owners_per_theme(
            spark, archive.folder
        ).collect()
    }
    assert estimates == {
        theme: [approx_distinct_count(column) for column in zip(*rows)]
        for theme, rows in pairs.items()
    }


def test_daily_reach_is_within_tolerance(spark, archive):
    rows = [row for row in get_listed_sets(archive) if row[1] is not None]
    estimates = {
        day: counts
        for day, *counts in queries.approx_daily_reach(spark, archive.folder).collect()
    }
    assert estimates == {
        day: [
            approx_distinct_count(row[1:] for row in rows if row[0] == day),
            approx_distinct_count(row[1:] for row in rows if row[0] <= day),
        ]
        for day in {row[0] for row in rows}
    }


def test_price_quantiles_are_within_tolerance(spark, archive):
    theme_ids_by_set = get_theme_ids_by_set(archive)
    prices_by_theme = defaultdict(list)
    for row in archive.table("owned_facts").filter("price > 0").collect():
        prices_by_theme[theme_ids_by_set.get(row.set_num)].append(row.price)
    estimates = queries.approx_price_quantiles(spark, archive.folder).collect()
    assert {row.theme_id: row.n_prices for row in estimates} == {
        k: len(v) for k, v in prices_by_theme.items()
    }
    for row in estimates:
        prices = prices_by_theme[row.theme_id]
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in prices
            assert sum(price < row[name] for price in prices) <= (
                quantile + 0.01
            ) * len(prices)
            assert sum(price <= row[name] for price in prices) >= (
                quantile - 0.01
            ) * len(prices)


def assert_frequent_items_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        set_num for set_num, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for set_num, estimate in estimates.items():
        assert exact_counts[set_num] >= 0.004 * total
        assert abs(estimate - exact_counts[set_num]) <= math.ceil(0.001 * total)


def test_frequent_sets_are_within_tolerance(spark, archive):
    estimates = dict(queries.approx_frequent_sets(spark, archive.folder).collect())
    assert_frequent_items_within_bounds(
        estimates, Counter(set_num for *_, set_num in get_listed_sets(archive))
    )


def test_frequent_sets_are_within_tolerance_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    n = col("id")
    set_num = (
        when(n % 200 == 0, "at")
        .when(n % 260 == 1, "below")
        .when(n % 3 == 2, "hot")
        .otherwise(n.cast("string"))
    )
    set_nums_df = spark.range(300_000, numPartitions=7).select(set_num.alias("set_num"))
    pages_df = set_nums_df.select(
        array(struct(struct("set_num").alias("set"))).alias("results")
    )
    estimates = dict(
        sketches.find_frequent_sets(pages_df, min_share=0.005, slack=0.001).collect()
    )
    assert_frequent_items_within_bounds(
        estimates, Counter(set_nums_df.toArrow()["set_num"].to_pylist())
    )
