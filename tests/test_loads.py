from decimal import Decimal

import pytest
from setlake.plans import all_zones, first_stars, queries
from setlake.plans.backfill import SKIPPED_TABLE, run_backfill
from setlake.plans.sql_refresh import refresh_from_sql
from setlake.sources import datasets
from setlake.sources.landing_zone import LandingZone, list_files
from setlake.star import model
from tests.helpers import assert_rows_equal, jan, land_daily_inputs, land_file
from tests.messy_archive import generate_messy_tables, write_archive

ZERO = Decimal("0.00")

# Maps each day to its owned set numbers and owner ID. 5 January has only partial inputs.
HISTORY = {
    2: (["a", None], 7),
    3: (["a", "b", "b", None], 7),
    4: (["b", "c"], 7),
    6: (["c", "B", None], 8),
}
HISTORY_FACTS = [
    ("a", 8, None, None),
    (None, 8, None, None),
    ("b", 8, jan(3), ZERO),
    ("b", 8, jan(3), ZERO),
    (None, 8, jan(3), ZERO),
    ("c", 8, jan(4), ZERO),
    ("B", 8, jan(6), ZERO),
    (None, 8, jan(6), ZERO),
]


def read_fact(lake):
    return lake.cleansed(model.OWNED_SETS).read()


@pytest.fixture
def history(zone):
    for day, (owned, owner) in HISTORY.items():
        land_daily_inputs(zone, jan(day), owned, [owner], set_name=f"Tram {day}")
    land_file(
        zone,
        datasets.OWNED_PAGES,
        jan(5),
        '{"results": [{"set": {"set_num": "skipped"}}]}',
    )
    return zone


def test_backfill_matches_daily_loads(history, lake):
    report = run_backfill(history, lake, jan(2), jan(6))
    assert report.loaded == [jan(day) for day in HISTORY]
    assert report.skipped == {
        jan(5): ["Catalog/Sets", "Catalog/Themes", "Users/Profile"]
    }
    assert_rows_equal(read_fact(lake), HISTORY_FACTS)
    assert lake.curated(datasets.SETS).read().first()["name"] == "Tram 6"
    assert lake.cleansed(model.SETS).read().first().SetName == "Tram 6"
    assert lake.cleansed(model.DATE).read().count() == 31 + 6


def test_load_all_zones_matches_daily_loads_per_zone(spark, history, lake, tmp_path):
    land_daily_inputs(history, jan(7), owners=[1, 2])
    # This JSON line is intentionally truncated.
    land_file(history, datasets.OWNED_PAGES, jan(7), '{"results": [')
    fact_table = all_zones.load_all_zones(list_files(spark, tmp_path), lake)
    assert_rows_equal(fact_table.read(), [("landing", *row) for row in HISTORY_FACTS])
    assert_rows_equal(
        lake.cleansed(all_zones.REPORT_TABLE)
        .read()
        .select("drop_date", "refusal")
        .dropna(),
        [
            (jan(5), "missing Catalog/Sets, Catalog/Themes, Users/Profile"),
            (jan(7), "several profiles"),
        ],
    )
    assert_rows_equal(
        lake.quarantine(all_zones.QUARANTINE_TABLE).read().select("line"),
        [('{"results": [',)],
    )


@pytest.mark.parametrize("days_per_load", [1, 31])
def test_backfill_skips_day_with_two_profiles_for_any_batch_size(
    history, lake, days_per_load
):
    land_daily_inputs(history, jan(5), owned=["skipped"], owners=[1, 2])
    run_backfill(history, lake, jan(2), jan(6), days_per_load=days_per_load)
    assert_rows_equal(lake.audit(SKIPPED_TABLE).read(), [(jan(5), "a sole profile")])
    assert_rows_equal(read_fact(lake), HISTORY_FACTS)


def test_days_after_the_last_profile_are_reported_as_skipped(spark, lake, tmp_path):
    tables = generate_messy_tables(seed=1)
    tables["owner_profile"] = [{"drop_date": jan(2), "user_id": 1}]
    queries.load_backfill(spark, write_archive(tmp_path, tables), lake=lake)
    assert_rows_equal(
        lake.audit(SKIPPED_TABLE).read().select("load_date"),
        [(jan(day),) for day in range(3, 10)],
    )


def test_load_all_zones_reads_part_files(spark, zone, lake, tmp_path_factory):
    land_daily_inputs(zone, jan(2), owned=["a", "b"])
    zones_dir = tmp_path_factory.mktemp("zones")
    for dataset in datasets.DAILY_INPUTS:
        df = zone.read(dataset, jan(2))
        LandingZone(spark, zones_dir / "parts").land(
            dataset, jan(2), df.union(df) if "Sets" in dataset.name else df
        )
    fact_table = all_zones.load_all_zones(list_files(spark, zones_dir), lake)
    assert_rows_equal(
        fact_table.read().select("root", "set_num"),
        [("parts", "a"), ("parts", "b")] * 2,
    )


def test_load_first_stars_reports_every_root_and_file(spark, history, lake, tmp_path):
    land_file(history, datasets.THEMES, jan(2), "id,name\n1,Town\n2\n")
    land_file(
        LandingZone(spark, tmp_path / "partial"), datasets.THEMES, jan(2), "id,name\n"
    )
    tables = first_stars.load_first_stars(list_files(spark, tmp_path), lake)
    assert_rows_equal(
        tables[model.SETS].read(), [("landing", "a", "Tram 2", 1999, 5, "Town", "u")]
    )
    assert_rows_equal(
        tables[first_stars.QUARANTINE].read().select("record", "reason"),
        [("2", "1 fields instead of 2")],
    )
    assert_rows_equal(
        lake.audit(first_stars.REPORT_TABLE).read(),
        [("landing", jan(2)), ("partial", None)],
    )
    assert_rows_equal(
        lake.audit(first_stars.AUDIT_TABLE).read().drop("root", "path"),
        [(1, 0)] * 3 + [(1, 1)],
    )


def test_refresh_from_sql_rebuilds_table_from_daily_views(spark, history, lake):
    spark.range(1).createOrReplaceTempView("sets")
    table = refresh_from_sql(history, lake, jan(3), "Listed", queries.LISTED_SETS_SQL)
    assert_rows_equal(table.read(), [("a", "Tram 3", "Town", 1)])
    reordered = """
        SELECT (SELECT count(*) FROM date) AS TimesListed, 'x' AS Theme, 'y' AS SetName, string(user_id) AS SetNumber
        FROM profiles
    """
    refresh_from_sql(history, lake, jan(6), "Listed", reordered)
    for day, statement in (
        (5, reordered),
        (6, "SELECT nonsense"),
        (6, reordered.replace("'x'", "string(1 DIV 0)")),
    ):
        with pytest.raises(Exception, match="lacks|UNRESOLVED_COLUMN|DIVIDE_BY_ZERO"):
            refresh_from_sql(history, lake, jan(day), "Listed", statement)
    assert_rows_equal(table.read(), [("8", "y", "x", 31 + 6)])
    assert_rows_equal(spark.table("sets"), [(0,)])
    assert spark.catalog.dropTempView("sets") and not spark.catalog.tableExists(
        "themes"
    )
