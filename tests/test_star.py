from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from setlake.errors import InvalidInputError
from setlake.sources.archive import SCHEMAS, Archive
from setlake.star import dimensions, facts, history, model
from tests.helpers import (
    assert_rows_equal,
    at,
    get_file_mtimes,
    make_df,
    jan,
    make_results,
)

ZERO, PAID = Decimal("0.00"), Decimal("19.99")


@pytest.fixture
def fact(spark, lake):
    table = lake.cleansed(model.OWNED_SETS)
    rows = [("a", 1, jan(1), PAID), ("a", 1, None, None), (None, None, None, None)]
    table.create(make_df(spark, facts.COLUMNS, rows))
    return table


def test_sets_dimension_keeps_unmatched_sets_and_fans_out_on_duplicate_themes(spark):
    sets_df = make_df(
        spark,
        SCHEMAS["set_drops"],
        [{"set_num": str(id_), "theme_id": id_} for id_ in (1, 2, 3, None)],
    )
    themes_df = make_df(
        spark,
        "id bigint, name string",
        [(1, "one"), (2, "two"), (2, "Two"), (None, "none")],
    )
    assert_rows_equal(
        dimensions.sets_dimension(sets_df, themes_df).select("SetNumber", "Theme"),
        [("1", "one"), ("2", "two"), ("2", "Two"), ("3", None), ("None", None)],
    )


@pytest.mark.parametrize(
    "start, end, days",
    [
        (jan(2), jan(1), []),
        (jan(2), jan(2), [jan(2)]),
        (
            date(2024, 2, 28),
            date(2024, 3, 1),
            [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)],
        ),
    ],
)
def test_date_dimension_includes_start_and_end_dates(spark, start, end, days):
    assert_rows_equal(
        dimensions.date_dimension(spark, start, end),
        [(day, day.month, day.day, day.year) for day in days],
    )


def test_insert_only_merge_appends_duplicates_and_nulls_without_rewriting_files(
    spark, fact
):
    initial_rows = fact.read().collect()
    initial_mtimes = get_file_mtimes(fact.location)
    source_df = make_df(spark, "set_num string", [("a",), ("A",), ("A",), (None,)])
    for day in (jan(3), jan(4)):
        facts.insert_new_sets(fact, source_df, day, str(day))
    inserted_rows = [("A", None, jan(3), ZERO)] * 2 + [
        (None, None, jan(3), ZERO),
        (None, None, jan(4), ZERO),
    ]
    assert_rows_equal(fact.read(), initial_rows + inserted_rows)
    assert initial_mtimes.items() <= get_file_mtimes(fact.location).items()


@pytest.mark.parametrize("profile, owner", [([], None), ([(None,)], None), ([(5,)], 5)])
def test_all_facts_are_assigned_to_sole_owner(spark, fact, profile, owner):
    for _ in range(2):
        facts.assign_owner(
            fact, facts.get_sole_owner(make_df(spark, "user_id bigint", profile))
        )
    assert_rows_equal(
        fact.read(),
        [
            ("a", owner, jan(1), PAID),
            ("a", owner, None, None),
            (None, owner, None, None),
        ],
    )
    assert len(fact.versions()) == 2


def test_fact_table_round_trips_through_archive_schema(spark, fact):
    archived_df = facts.to_archived(fact.read())
    assert archived_df.dtypes == make_df(spark, SCHEMAS["owned_facts"], []).dtypes
    assert_rows_equal(facts.from_archived(archived_df), fact.read())


def test_get_sole_owner_rejects_multiple_profiles_even_if_identical(spark):
    with pytest.raises(InvalidInputError):
        facts.get_sole_owner(make_df(spark, "user_id bigint", [(5,), (5,)]))


def test_apply_price_entries_upserts_valid_rows_and_quarantines_invalid_rows(
    spark, lake, fact
):
    entries = [
        (1, 1, "a", jan(2), Decimal("5.00"), at(2), at(2)),
        (2, 1, "a", jan(3), None, at(2), at(2)),
        (3, 1, "a", jan(4), -PAID, at(9), at(9)),
        (4, 2, "a", None, PAID, at(2), at(2)),
        (5, None, "a", None, PAID, at(2), at(2)),
        (6, 2, None, None, PAID, at(2), at(2)),
    ]
    quarantine = lake.quarantine("PriceEntries")
    for _ in range(2):
        facts.apply_price_entries(
            fact, make_df(spark, SCHEMAS["price_entries"], entries), quarantine
        )
    assert_rows_equal(
        fact.read(),
        [
            ("a", 1, jan(3), PAID),
            ("a", 1, jan(3), None),
            ("a", 2, None, PAID),
            (None, None, None, None),
        ],
    )
    assert_rows_equal(
        quarantine.read().select("entry_id", "reason"),
        [(3, "negative price"), (5, "no owner"), (6, "no set number")],
    )


@pytest.mark.parametrize("announced, kept", [(1, ["b", None]), (2, ["a", "a", None])])
def test_sync_deletes_sets_only_when_snapshot_is_complete(spark, fact, announced, kept):
    pages = [
        (1, jan(2), 1, 9, 1, 1, make_results("a"), at(2), at(2)),
        (2, jan(3), 1, 9, 1, announced, make_results("b"), at(3), at(3)),
    ]
    for _ in range(2):
        facts.sync_with_lists(fact, make_df(spark, SCHEMAS["owned_pages"], pages))
    assert_rows_equal(fact.read().select("set_num"), [(set_num,) for set_num in kept])


def test_unchanged_set_starts_new_version_when_added_after_removal(spark):
    rows = [
        (2, "a", "x"),
        (3, "a", "x"),
        (4, "a", "x"),
        (6, None, None),
        (7, "a", "x"),
        (9, "a", None),
    ]
    drops_df = make_df(
        spark,
        SCHEMAS["set_drops"],
        [
            {"row_id": day, "drop_date": jan(day), "set_num": set_num, "name": name}
            for day, set_num, name in rows
        ],
    )
    assert_rows_equal(
        history.catalog_versions(drops_df).select(
            "valid_from", "valid_to", "is_current", "name"
        ),
        [
            (jan(2), jan(6), False, "x"),
            (jan(7), jan(9), False, "x"),
            (jan(9), None, True, None),
        ],
    )
    assert_rows_equal(
        history.detect_catalog_changes(drops_df),
        [
            (jan(6), "a", "removed", None),
            (jan(7), "a", "added", None),
            (jan(9), "a", "changed", "name"),
        ],
    )


def test_history_updates_incrementally_and_rebuilds_for_late_drop(
    spark, lake, messy_dir
):
    drops_df = Archive(spark, messy_dir).table("set_drops")
    table = lake.cleansed("SetsHistory")
    landed_dates, rebuild_days = [], []
    for day in (2, 3, 3, 6, 9, 8):
        landed_dates.append(jan(day))
        landed_df = drops_df.filter(drops_df.drop_date.isin(landed_dates))
        with mock.patch.object(
            history, "catalog_versions", wraps=history.catalog_versions
        ) as rebuild_spy:
            history.store_versions(table, landed_df)
        rebuild_days += [day] * rebuild_spy.call_count
        assert_rows_equal(table.read(), history.catalog_versions(landed_df))
    assert rebuild_days == [2, 8]
    assert len(table.versions()) == 5


def test_history_detects_late_drop_with_same_row_count_as_latest(spark, lake):
    table = lake.cleansed("SetsHistory")
    for days in ([2, 4], [2, 3, 4]):
        rows = [
            {"row_id": day, "drop_date": jan(day), "set_num": "a", "year": day}
            for day in days
        ]
        history.store_versions(table, make_df(spark, SCHEMAS["set_drops"], rows))
    assert_rows_equal(
        table.read().select("year", "valid_to"), [(2, jan(3)), (3, jan(4)), (4, None)]
    )


def test_history_detects_corrected_drop_with_same_row_count(spark, lake):
    table = lake.cleansed("SetsHistory")
    for name in ("old", "corrected"):
        row = {"row_id": 1, "drop_date": jan(2), "set_num": "a", "name": name}
        history.store_versions(table, make_df(spark, SCHEMAS["set_drops"], [row]))
    assert_rows_equal(table.read().select("name"), [("corrected",)])


@pytest.mark.parametrize("one_per_day", [False, True])
def test_select_first_arrivals_keeps_all_rows_with_null_keys(spark, one_per_day):
    expected = [
        ("x", "a", jan(2)),
        ("y", "a", jan(3)),
        ("x", "", jan(3)),
        ("x", "undated", None),
    ]
    expected += [
        ("x", None, jan(2)),
        ("x", None, jan(3)),
        ("x", None, None),
        (None, "a", jan(2)),
        (None, "a", jan(3)),
    ]
    later_rows = [
        ("x", "a", jan(3)),
        ("x", "a", None),
        ("y", "a", jan(4)),
        ("x", "", jan(4)),
    ]
    source_df = make_df(
        spark, "root string, set_num string, day date", expected + later_rows
    )
    assert_rows_equal(
        facts.select_first_arrivals(source_df, "day", ["root"], one_per_day), expected
    )
