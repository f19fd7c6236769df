"""Test the generic operators against plain Python reference implementations on random data."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from setlake.operators.graph import sum_path_weights, transitive_closure
from setlake.operators.joins import as_of_join
from setlake.operators.merge import compare_row_counts
from setlake.operators.overlap import find_overlapping_items
from setlake.operators.ranking import latest_per_key, rank_all
from setlake.operators.spreading import explode_range
from tests.helpers import assert_rows_equal, make_df, jan, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_latest_per_key_preserves_null_values_and_orders_nulls_lowest(spark):
    rows = [(1, None, 9, "x"), (1, -5, 1, "y"), (1, -5, 2, None), (2, None, 1, "z")]
    versions_df = make_df(spark, "key int, version int, id int, value string", rows)
    assert_rows_equal(latest_per_key(versions_df, ["key"], ["version", "id"]), rows[2:])


@pytest.mark.parametrize("group", [["team"], []])
def test_rank_all_is_consecutive_across_partitions(spark, group):
    rng = random.Random(1)
    rows = [(rng.choice([0, 0, 0, 1, 2]), rng.randrange(20), id_) for id_ in range(400)]
    rank_by_group, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-row[1], row[2])):
        rank_by_group[row[: len(group)]] += 1
        expected.append((*row, rank_by_group[row[: len(group)]]))
    with settings(spark, NO_COALESCE_SETTINGS):
        ranked_df = rank_all(
            make_df(spark, "team int, points int, id int", rows),
            group,
            [desc("points"), "id"],
        )
        assert_rows_equal(ranked_df, expected)


def test_explode_range_returns_all_values_across_multiple_partitions(spark):
    bounds = [(1, 95), (4, 4), (3, 2), (11, 20)]
    exploded_df = explode_range(
        make_df(spark, "a int, b int", bounds), col("a"), col("b"), "n", chunk=10
    )
    assert_rows_equal(
        exploded_df, [(a, b, n) for a, b in bounds for n in range(a, b + 1)]
    )
    partition_sizes_df = exploded_df.groupBy(spark_partition_id()).count()
    assert (
        partition_sizes_df.select(F.max("count")).first()[0] < 95
        or spark.sparkContext.defaultParallelism == 1
    )


def test_compare_row_counts_treats_nulls_as_equal(spark):
    old_df = make_df(spark, "a string, b int", [(None, None), (None, None), ("x", 1)])
    new_df = make_df(spark, "a string, b int", [(None, None), ("x ", 1)])
    assert_rows_equal(
        compare_row_counts(old_df, new_df),
        [(None, None, 2, 1), ("x", 1, 1, 0), ("x ", 1, 0, 1)],
    )


def test_as_of_join_matches_latest_version_on_or_before_date(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, 1, 2, 3]), rng.choice([None, *map(jan, range(1, 9))]))
        for _ in range(60)
    ]
    versions = [
        (rng.choice([None, 1, 2]), jan(rng.randint(3, 7)), n, rng.choice([None, n]))
        for n in range(20)
    ]

    def get_version_as_of(key, day):
        candidates = [
            version[1:]
            for version in versions
            if key and day and version[0] == key and version[1] <= day
        ]
        return max(candidates, default=(None, None, None))[::2]

    joined_df = as_of_join(
        make_df(spark, "key int, day date", rows),
        make_df(spark, "key int, since date, n int, value int", versions),
        *("key", "day", "since", "n"),
    )
    assert_rows_equal(joined_df, [(*row, *get_version_as_of(*row)) for row in rows])


def test_transitive_closure_handles_cycles_and_long_chains(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(15), rng.randrange(15)) for _ in range(20)] + [
        (n, n + 1) for n in range(14, 150)
    ]
    expected = []
    for start in {start for start, _ in edges}:
        visited, frontier, depth = set(), {start}, 0
        while frontier := {end for via, end in edges if via in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(start, end, depth) for end in frontier]
    assert_rows_equal(
        transitive_closure(make_df(spark, "start int, end int", edges)), expected
    )


def test_sum_path_weights_handles_exponentially_many_paths(spark):
    rng = random.Random(4)
    edges = [
        (n, n + step, rng.choice([1, 1, 1, 2, -1, 0]))
        for n in range(40)
        for step in (1, 1, 2)
    ]
    totals = defaultdict(Counter)
    for start, end, weight in reversed(edges):
        totals[start].update({end: weight})
        totals[start].update(
            {descendant: weight * total for descendant, total in totals[end].items()}
        )
    assert_rows_equal(
        sum_path_weights(make_df(spark, "start int, end int, weight int", edges)),
        [
            (start, end, total)
            for start, totals_by_end in totals.items()
            for end, total in totals_by_end.items()
        ],
    )


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_find_overlapping_items_matches_brute_force(spark, min_shared):
    rng = random.Random(min_shared)
    sizes = [60, 60, 45, 30] + [rng.randint(1, 9) for _ in range(50)]
    holdings = [
        (holder, item)
        for holder, size in enumerate(sizes)
        for item in rng.choices(range(50), k=size)
    ]
    holders_by_item = defaultdict(set)
    for holder, item in holdings:
        holders_by_item[item].add(holder)
    expected = [
        (
            a,
            b,
            len(holders_by_item[a] & holders_by_item[b]),
            len(holders_by_item[a]),
            len(holders_by_item[b]),
        )
        for a, b in combinations(sorted(holders_by_item), 2)
        if len(holders_by_item[a] & holders_by_item[b]) >= min_shared
    ]
    assert expected
    distinct_holdings_df = make_df(spark, "holder int, item int", set(holdings))
    assert_rows_equal(
        find_overlapping_items(distinct_holdings_df, min_shared, block_size=4), expected
    )


def test_find_overlapping_items_avoids_pair_explosion_for_two_large_holders(spark):
    skewed_df = spark.range(400_000).select(
        (col("id") % 2).alias("holder"), expr("id div 2").alias("item")
    )
    holdings_df = skewed_df.union(
        make_df(spark, "holder bigint, item bigint", [(9, 5), (9, 6)])
    )
    assert_rows_equal(find_overlapping_items(holdings_df, 3), [(5, 6, 3, 3, 3)])
