"""Test reports on a small archive against hand-computed expected rows."""

from datetime import date
from decimal import Decimal

import pytest

from setlake.quality.queries import star_integrity
from setlake.reports import queries
from setlake.star.queries import dim_profile_history, star_surrogate_keys
from tests.helpers import assert_rows_equal, at, jan
from tests.messy_archive import write_archive

NOVEMBER = date(2024, 11, 1)
DECEMBER = date(2024, 12, 1)
NONE, FIVE, TEN, FIFTEEN = (Decimal(f"{amount}.00") for amount in (0, 5, 10, 15))

SETS = [(2, "z", 1990, 1), (3, "a", 2000, 2)]
SETS += [(3, "a", 2000, 1), (3, "b", 2010, 1), (3, "c", 2005, 1), (3, "d", None, 9)]
FETCHES = [
    (1, 2, 2, "ann"),
    (2, 3, 1, "bo"),
    (3, 3, 2, "anne"),
    (4, 3, 2, "ann"),
    (5, 4, 2, None),
    (6, 4, 1, "bo"),
]
TABLES = {
    "set_drops": [
        {
            "row_id": row_id,
            "drop_date": jan(day),
            "set_num": set_num,
            "year": year,
            "theme_id": theme_id,
        }
        for row_id, (day, set_num, year, theme_id) in enumerate(SETS)
    ],
    "theme_drops": [(1, jan(3), 1, "Town", None), (2, jan(3), 2, "Space", None)],
    "profile_drops": [
        {
            "fetch_id": fetch_id,
            "drop_date": jan(day),
            "user_id": user_id,
            "username": username,
            "fetched_at": at(day),
        }
        for fetch_id, day, user_id, username in FETCHES
    ],
    "owned_facts": [
        ("a", 1, NOVEMBER, TEN),
        ("a", 1, jan(1), NONE),
        ("b", 2, jan(5), FIVE),
        ("d", 2, None, -FIVE),
        ("x", 3, None, None),
        (None, None, jan(2), None),
    ],
    "inventories": [(1, 1, "a"), (2, 2, "a"), (3, 1, "b"), (4, 1, "c"), (5, 1, "z")],
    "inventory_parts": [
        (1, "old", 1, 9, False),
        (1, "01", 1, 2, False),
        (2, "01", 1, 2, False),
        (2, "01", None, 1, True),
        (2, "1", 1, 3, False),
        (3, "01", 4, 6, None),
        (3, "rare", 4, 1, True),
        (4, "01", 1, 1, False),
        (4, "1", 1, 5, False),
        (5, "1", 1, 7, False),
    ],
    "inventory_sets": [(2, "c", None)],
}

EXPECTED = {
    queries.spend_rollup: [
        ("month", "Town", 2024, 11, 1, 1, 1, TEN),
        ("month", "Town", 2025, 1, 2, 2, 1, FIVE),
        ("month", None, None, None, 2, 2, 0, NONE),
        ("month", None, 2025, 1, 1, 0, 0, NONE),
        ("year", "Town", 2024, None, 1, 1, 1, TEN),
        ("year", "Town", 2025, None, 2, 2, 1, FIVE),
        ("year", None, None, None, 2, 2, 0, NONE),
        ("year", None, 2025, None, 1, 0, 0, NONE),
        ("theme", "Town", None, None, 3, 2, 2, FIFTEEN),
        ("theme", None, None, None, 3, 2, 0, NONE),
        ("total", None, None, None, 6, 3, 2, FIFTEEN),
    ],
    queries.collection_growth: [
        (1, NOVEMBER, 1, TEN, 1, TEN),
        (1, DECEMBER, 0, NONE, 1, TEN),
        (1, jan(1), 1, NONE, 2, TEN),
        (2, jan(1), 1, FIVE, 1, FIVE),
    ],
    queries.theme_completion: [
        (1, 1, 1, 3, 1 / 3, "b"),
        (2, 1, 1, 3, 1 / 3, "c"),
        (2, 9, 1, 1, 1.0, None),
    ],
    queries.owner_piece_stock: [(1, 12, 3, "01", 6), (2, 7, 2, "01", 6)],
    queries.buildable_sets: [(1, 2, "b", 6)],
    queries.inventory_version_changes: [
        ("a", 2, 1, "part", "old", 1, 9, 0),
        ("a", 2, 1, "part", "1", 1, 0, 3),
        ("a", 2, 1, "spare", "01", None, 0, 1),
        ("a", 2, 1, "set", "c", None, 0, 1),
    ],
    star_integrity: [
        ("Sets", 1, 1, 2, 2, 1),
        ("Profile", 1, 1, 4, 0, 1),
        ("Date", 2, 1, 3, 0, 1),
    ],
    star_surrogate_keys: [
        (*keys, *fact)
        for keys, fact in zip(
            [
                (2, 2, 20241101),
                (2, 2, 20250101),
                (3, 1, 20250105),
                (5, 1, -1),
                (-1, -1, -1),
                (-1, -1, 20250102),
            ],
            TABLES["owned_facts"],
        )
    ],
    dim_profile_history: [
        (1, at(3), None, True, "bo", None),
        (2, at(2), at(4), False, "ann", None),
        (2, at(4), None, True, None, None),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_returns_expected_rows(spark, tmp_path, query):
    assert_rows_equal(query(spark, write_archive(tmp_path, TABLES)), EXPECTED[query])
