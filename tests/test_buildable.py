"""Test that buildable sets are exact for any partitioning, without materializing every owner-set pair."""

import random
import re

import pyarrow.parquet as pq
import pytest

from setlake.operators import containment, materialize
from setlake.query_index import load_equivalent_sql
from setlake.reports import inventory
from setlake.reports.queries import buildable_sets
from setlake.sources.archive import Archive
from setlake.star.current import current_inventories
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    final_plan,
    to_local_path,
    settings,
)
from tests.messy_archive import write_archive


def write_inventory_archive(
    folder, sets: dict[str, list[tuple]], owned: list[tuple]
) -> str:
    """Write an archive from ``sets``, with (part, quantity, is_spare) rows per set, and ``owned`` (owner, set) pairs."""
    part_rows = [
        (n, part, 1, qty, is_spare)
        for n, rows in enumerate(sets.values())
        for part, qty, is_spare in rows
    ]
    tables = {
        "inventories": [(n, 1, set_num) for n, set_num in enumerate(sets)],
        "inventory_parts": part_rows,
        "owned_facts": [(set_num, owner, None, None) for owner, set_num in owned],
    }
    return write_archive(folder, tables)


def test_does_not_materialize_owner_set_cross_product(spark, tmp_path, monkeypatch):
    n_owners = 5000
    row_counts = []
    original_copy = materialize._copy

    def counting_copy(df, folder):
        written_df = original_copy(df, folder)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(materialize, "_copy", counting_copy)
    sets = {
        "tub": [("brick", 200, False)],
        **{f"wall{n}": [("brick", n, False)] for n in range(1, 202)},
    }
    folder = write_inventory_archive(
        tmp_path, sets, [(owner, "tub") for owner in range(n_owners)]
    )
    assert_rows_equal(
        buildable_sets(spark, folder),
        [(owner, 200, "wall200", 200) for owner in range(n_owners)],
    )
    assert 0 < sum(row_counts) < 10 * n_owners


def test_matches_sql_with_multiple_blocks_passes_and_skewed_owner(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inventory, "shuffle_width", lambda spark: 1)
    monkeypatch.setattr(inventory, "MAX_BROADCAST_PARTS", 0)
    rng = random.Random(7)

    def make_part_row():
        return (
            f"p{int(rng.expovariate(0.1))}",
            rng.choice([1, 1, 2, 3, 8, 70]),
            rng.choice([False, None, True]),
        )

    sets = {
        f"s{n}": [make_part_row() for _ in range(rng.randint(1, 16))]
        for n in range(300)
    }
    owned = [(rng.randrange(-400, 400), rng.choice(list(sets))) for _ in range(5000)]
    owned += [(2**40, set_num) for set_num in rng.choices(list(sets), k=250)]
    archive = Archive(spark, write_inventory_archive(tmp_path, sets, owned))
    tables = (
        archive.table("owned_facts"),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )
    assert_matches_sql(
        inventory.find_buildable_sets(*tables, lines_per_block=9000),
        tmp_path,
        load_equivalent_sql(buildable_sets),
    )


def test_handles_large_quantities_spares_and_ties_across_blocks(spark, tmp_path):
    max_int = 2**31 - 1
    part_rows = [("brick", max_int, False)] * 3
    sets = {
        "bag": [("brick", max_int, True)],
        "\U0001f600": part_rows,
        "～": part_rows,
        "one more": [*part_rows, ("brick", 1, None)],
        "only spares": [("brick", 1, True)],
    }
    owned = [(1, "bag")] * 3 + [(2, "bag")] * 2 + [(3, "～")] + [(4, "bag")] * 4
    archive = Archive(spark, write_inventory_archive(tmp_path, sets, owned))
    tables = (
        archive.table("owned_facts"),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )
    expected = [
        (1, 2, "～", 3 * max_int),
        (3, 1, "\U0001f600", 3 * max_int),
        (4, 3, "one more", 3 * max_int + 1),
    ]
    conf_before = spark.conf.getAll
    assert_rows_equal(inventory.find_buildable_sets(*tables), expected)
    assert_rows_equal(
        inventory.find_buildable_sets(*tables, lines_per_block=2), expected
    )
    assert spark.conf.getAll == conf_before


def test_empty_archive_returns_no_rows(spark, empty_dir):
    assert_matches_sql(
        buildable_sets(spark, empty_dir), empty_dir, load_equivalent_sql(buildable_sets)
    )


def make_edge_case_tables(spark, folder) -> tuple:
    """Build input tables with null keys and duplicates.

    Owners 0 to 59 can build "wall". Owner 99, who has many inventory lines, can also build "tub".
    """
    sets = {
        "tub": [
            ("brick", 1, None),
            ("brick", 1, None),
            (None, 9, False),
            ("brick", None, False),
        ],
        "wall": [("brick", 1, False), ("door", 0, False)],
        "crate": [("brick", 1, True)] * 8,
        None: [("brick", 1, False)],
    }
    owned = (
        [(owner, "tub") for owner in range(60)]
        + [(99, "crate")] * 2
        + [(None, "tub"), (98, None)]
    )
    archive = Archive(spark, write_inventory_archive(folder, sets, owned))
    return (
        archive.table("owned_facts"),
        current_inventories(archive),
        archive.table("inventory_parts"),
    )


EDGE_CASE_EXPECTED = [(owner, 1, "wall", 1) for owner in range(60)] + [
    (99, 2, "tub", 2)
]


def spy_on_holdings(monkeypatch, extract) -> list:
    """Patch ``stock_blocks`` and return a list that collects ``extract(holdings_df)`` for each pass."""
    captured = []
    original_stock_blocks = containment.stock_blocks

    def spy(holdings_df, n_blocks):
        captured.append(extract(holdings_df))
        return original_stock_blocks(holdings_df, n_blocks)

    monkeypatch.setattr(containment, "stock_blocks", spy)
    return captured


def test_single_pass_scans_catalog_lines_once_for_skewed_and_regular_owners(
    spark, tmp_path, monkeypatch
):
    plans = spy_on_holdings(monkeypatch, final_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows_equal(
            inventory.find_buildable_sets(
                *make_edge_case_tables(spark, tmp_path), lines_per_block=128
            ),
            EDGE_CASE_EXPECTED,
        )
    (plan,) = plans
    assert len(re.findall(r"FileScan parquet \[[^\]]*\blines#", plan)) == 1
    assert re.search(r"ReusedExchange \[[^\]]*\blines#", plan)


def test_each_pass_reads_only_its_owner_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inventory, "shuffle_width", lambda spark: 1)
    monkeypatch.setattr(inventory, "OWNERS_PER_BLOCK", 16)
    files = spy_on_holdings(
        monkeypatch, lambda holdings_df: set(holdings_df.inputFiles())
    )
    assert_rows_equal(
        inventory.find_buildable_sets(
            *make_edge_case_tables(spark, tmp_path), lines_per_block=128
        ),
        EDGE_CASE_EXPECTED,
    )
    assert len(files) == 2
    owner_files = [
        file
        for file in set.union(*files)
        if "profile_id" in pq.read_schema(to_local_path(file)).names
    ]
    assert owner_files and all("/turn=" in file for file in owner_files)
