"""Test that per-owner piece stock is exact on edge cases and shuffles the joined inventory lines only once."""

import re

import pytest

from setlake.reports import inventory
from setlake.reports.queries import owner_piece_stock
from tests.helpers import assert_rows_equal, make_df, settings


def tables(
    spark, owned_sets: list[tuple], inventories: list[tuple], lines: list[tuple]
) -> tuple:
    return (
        make_df(spark, "profile_id bigint, set_num string", owned_sets),
        make_df(spark, "set_num string, inventory_id bigint", inventories),
        make_df(
            spark,
            "inventory_id bigint, part_num string, color_id int, quantity int",
            lines,
        ),
    )


def shuffle_row_counts(df, capsys) -> list[float]:
    """Run the query and return the row count of each shuffle stage in the executed plan."""
    df.collect()
    df.explain("formatted")
    return [
        float(n)
        for n in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
        )
    ]


def test_inventory_lines_of_owned_sets_are_shuffled_once(spark, capsys):
    n_owners, n_parts = 300, 100
    owned_sets = [(owner, "tub") for owner in range(n_owners)]
    lines = [(1, f"p{part}", 1, 2) for part in range(n_parts)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stock_df = inventory.compute_piece_stock(
            *tables(spark, owned_sets, [("tub", 1)], lines)
        )
        assert (
            n_owners
            < sum(shuffle_row_counts(stock_df, capsys))
            < 1.2 * n_owners * n_parts
        )
    assert_rows_equal(
        stock_df, [(owner, 2 * n_parts, n_parts, "p0", 2) for owner in range(n_owners)]
    )


def test_inventory_lines_of_large_owner_are_aggregated_before_shuffle(spark, capsys):
    n_sets, n_parts = 300, 100
    inventories = [(f"s{n}", 1) for n in range(n_sets)]
    owned_sets = [(7, set_num) for set_num, _ in inventories]
    lines = [(1, f"p{part}", 1, 1) for part in range(n_parts)]
    stock_df = inventory.compute_piece_stock(
        *tables(spark, owned_sets, inventories, lines), lines_per_task=4000
    )
    assert max(shuffle_row_counts(stock_df, capsys)) < 0.1 * n_sets * n_parts
    assert_rows_equal(stock_df, [(7, n_sets * n_parts, n_parts, "p0", n_sets)])


@pytest.mark.parametrize(
    "options",
    [{}, {"lines_per_task": 20}, {"lines_per_task": 3}],
    ids=["none", "one", "all"],
)
def test_handles_nulls_duplicates_and_ties_at_any_skew_threshold(spark, options):
    max_int = 2**31 - 1
    owned_sets = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, "huge"),
        (3, "twin"),
        (3, "twin"),
    ]
    owned_sets += [(None, "a"), (4, None), (4, "unknown"), (4, "void"), (4, "no id")]
    inventories = [
        ("a", 1),
        ("b", 2),
        ("huge", 3),
        ("twin", 3),
        ("void", 4),
        ("no id", None),
    ]
    lines = [
        (1, "01", None, 1),
        (1, "01", None, 1),
        (1, "01", 0, 1),
        (1, "1", 0, 3),
        (2, "1", 0, 1),
        (2, "", 5, 1),
    ]
    lines += [(3, "x", 1, max_int), (3, "x", 1, max_int), (None, "x", 1, 1)]
    lines += [(4, None, 1, 1), (4, "x", 1, None), (4, "x", 1, 0), (4, "x", 1, -1)]
    stock_df = inventory.compute_piece_stock(
        *tables(spark, owned_sets, inventories, lines), **options
    )
    assert_rows_equal(
        stock_df,
        [(1, 14, 4, "1", 7), (2, 6, 3, "01", 3), (3, 6 * max_int, 1, "x", 6 * max_int)],
    )


def test_empty_archive_returns_no_rows(spark, empty_dir):
    assert_rows_equal(owner_piece_stock(spark, empty_dir), [])
