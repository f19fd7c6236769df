"""Test that streaming jobs produce the same result with out-of-order rows and interrupted or replayed batches."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth

from setlake.errors import InvalidInputError
from setlake.sources import datasets
from setlake.sources.archive import SCHEMAS
from setlake.sources.lake import Lake
from setlake.sources.table import Table
from setlake.star import facts, model
from setlake.streaming import daily, feeds, queries, star
from setlake.streaming.partitioned import PartitionedTable
from tests.helpers import (
    assert_rows_equal,
    get_file_mtimes,
    final_plan,
    make_df,
    jan,
    make_results,
    land_daily_inputs,
    land_file,
    settings,
)

JOBS = {
    queries.stream_raw_to_curated: (feeds.CuratedPages, ["owned_pages"]),
    queries.stream_hourly_fetches: (feeds.HourlyFetches, ["owned_pages"]),
    queries.stream_pages_with_profiles: (
        feeds.PagesWithProfiles,
        ["owned_pages", "profile_drops"],
    ),
    queries.stream_landing_ready: (feeds.LandingReadiness, ["landing_files"]),
    queries.stream_dim_sets: (star.SetsDimension, ["set_drops"]),
    queries.stream_profile_upsert: (star.CurrentProfiles, ["profile_drops"]),
    queries.stream_fact_merge: (star.FactMerge, ["owned_pages"]),
    queries.stream_daily_load: (
        daily.DailyStar,
        ["set_drops", "theme_drops", "owner_profile", "owned_pages"],
    ),
}


def make_page_json_line(page_id: int, day: int) -> str:
    ts = f"2025-01-0{day}T10:00:00Z"
    return f'{{"page_id": {page_id}, "drop_date": "{jan(day)}", "fetched_at": "{ts}", "landed_at": "{ts}"}}\n'


def test_failure_between_batch_writes_causes_no_data_loss_or_duplicates(
    zone, lake, monkeypatch
):
    def run_job():
        job = feeds.HourlyFetches(lake)
        job.start(zone.stream(datasets.OWNED_PAGES)).awaitTermination()
        return job.result().select(dayofmonth("hour_start"), "n_pages")

    def fail_write(*_):
        raise OSError("power cut")

    land_file(zone, datasets.OWNED_PAGES, jan(2), make_page_json_line(1, 2))
    assert_rows_equal(run_job(), [(2, 1)])
    land_file(
        zone,
        datasets.OWNED_PAGES,
        jan(9),
        make_page_json_line(1, 2)
        + make_page_json_line(2, 2)
        + make_page_json_line(3, 9),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(PartitionedTable, "overwrite", fail_write)
        run_job()
    for _ in range(2):
        assert_rows_equal(run_job(), [(2, 2), (9, 1)])


def test_late_older_drop_does_not_overwrite_dimension(spark, lake):
    job = star.SetsDimension(lake, make_df(spark, "id bigint, name string", []))
    snapshots = []
    for batch_id, (day, set_num) in enumerate([(7, "a"), (9, "b"), (8, "c"), (9, "d")]):
        job.apply(
            make_df(
                spark,
                SCHEMAS["set_drops"],
                [{"drop_date": jan(day), "set_num": set_num}],
            ),
            batch_id,
        )
        snapshots.append(
            "".join(sorted(row.SetNumber for row in job.result().collect()))
        )
    assert snapshots == ["a", "b", "b", "bd"]


def test_drop_date_is_derived_from_folder_when_column_is_missing(spark, zone, lake):
    for day in (4, 3):
        land_daily_inputs(zone, jan(day), set_name=f"Tram {day}")
        job = star.SetsDimension(lake, make_df(spark, "id bigint, name string", []))
        job.start(zone.stream(datasets.SETS)).awaitTermination()
        assert_rows_equal(job.result().select("SetName"), [("Tram 4",)])


def test_late_page_updates_only_rows_inserted_by_stream(spark, lake):
    initial_df = make_df(spark, "set_num string", [("old",)]).select(
        facts.fact_columns(1, jan(8))
    )
    lake.cleansed(model.OWNED_SETS).create(initial_df)
    job = star.FactMerge(lake)
    initial_files = set(job.result().inputFiles())
    for batch_id, day in enumerate([9, 2, 5]):
        page = {
            "drop_date": jan(day),
            "user_id": 1,
            "results": make_results("old", "new"),
        }
        job.apply(job.prepare(make_df(spark, SCHEMAS["owned_pages"], [page])), batch_id)
    assert_rows_equal(
        job.result().select("set_num", "Date"), [("old", jan(8)), ("new", jan(2))]
    )
    assert initial_files < set(job.result().inputFiles())


def test_profiles_without_user_id_are_quarantined_once(spark, lake):
    batch_df = make_df(
        spark, SCHEMAS["profile_drops"], [{"fetch_id": 1, "drop_date": jan(2)}]
    )
    for _ in range(2):
        star.CurrentProfiles(lake).apply(batch_df, 0)
    assert_rows_equal(
        lake.quarantine("Profiles").read().select(*batch_df.columns), batch_df
    )


def test_upsert_rewrites_only_affected_partitions(spark, lake):
    table = PartitionedTable(lake.cleansed("Peaks"), "day date, n bigint", "day")

    def get_daily_max(df):
        return df.groupBy("day").agg(F.max("n").alias("n"))

    def get_first_partition_mtimes():
        return {
            file: mtime
            for file, mtime in get_file_mtimes(lake.folder).items()
            if "2025-01-01" in str(file)
        }

    table.merge(
        make_df(spark, table.schema, [(jan(1), 1), (jan(2), 1), (jan(3), 9)]),
        get_daily_max,
    )
    initial_mtimes = get_first_partition_mtimes()
    table.merge(make_df(spark, table.schema, [(jan(2), 5), (jan(3), 5)]), get_daily_max)
    assert_rows_equal(
        lake.sql("SELECT day, n FROM Peaks"), [(jan(1), 1), (jan(2), 5), (jan(3), 9)]
    )
    assert get_first_partition_mtimes() == initial_mtimes != {}


def test_page_without_drop_date_is_rejected(spark, lake):
    with pytest.raises(InvalidInputError):
        feeds.CuratedPages(lake).apply(
            make_df(spark, SCHEMAS["owned_pages"], [{"page_id": 1}]), 0
        )


def test_batches_use_adaptive_query_execution_for_skew_handling(
    zone, lake, monkeypatch
):
    plans = []

    def capture_plan(job, batch_df, batch_id):
        plans.append(final_plan(batch_df.groupBy("page_id").count()))

    monkeypatch.setattr(feeds.CuratedPages, "apply", capture_plan)
    land_file(zone, datasets.OWNED_PAGES, jan(2), make_page_json_line(1, 2))
    feeds.CuratedPages(lake).start(zone.stream(datasets.OWNED_PAGES)).awaitTermination()
    assert "AQEShuffleRead" in plans[0]


def test_drop_date_filter_prunes_partitions_in_any_catalog(spark, lake):
    pages = [{"page_id": day, "drop_date": jan(day)} for day in (2, 3)]
    feeds.CuratedPages(lake).apply(make_df(spark, SCHEMAS["owned_pages"], pages), 0)
    for lake_instance in (lake, Lake(spark, lake.folder, f"{lake.database}_later")):
        filtered_df = lake_instance.sql(
            "SELECT page_id FROM history_Users_Sets WHERE drop_date = '2025-01-03'"
        )
        assert "PartitionFilters: [isnotnull(drop_date" in final_plan(filtered_df)
        assert_rows_equal(filtered_df, [(3,)])


def test_fact_table_stays_readable_during_insert_only_batch(spark, lake, monkeypatch):
    lake.cleansed(model.OWNED_SETS).create(make_df(spark, facts.COLUMNS, []))
    monkeypatch.delattr(Table, "exchange")
    job = star.FactMerge(lake)
    for batch_id, set_nums in enumerate(["a", "ab"]):
        page = {
            "drop_date": jan(2 + batch_id),
            "user_id": 1,
            "results": make_results(*set_nums),
        }
        job.apply(job.prepare(make_df(spark, SCHEMAS["owned_pages"], [page])), batch_id)
    assert_rows_equal(
        job.result().select("set_num", "Date"), [("a", jan(2)), ("b", jan(3))]
    )


def test_small_profile_batches_do_not_rewrite_files_until_bucket_compaction(
    spark, lake
):
    job = star.CurrentProfiles(lake, max_writes=2)
    changes_table = lake.cleansed("ProfileChanges")

    def apply_batch(batch_id, user_ids):
        base_row = {
            "fetch_id": batch_id,
            "drop_date": jan(2),
            "username": f"v{batch_id}",
        }
        rows = [base_row | {"user_id": user_id} for user_id in user_ids]
        job.apply(make_df(spark, SCHEMAS["profile_drops"], rows), batch_id)
        return set(changes_table.read().inputFiles())

    first_files = apply_batch(0, range(200))
    second_files = apply_batch(1, range(30))
    third_files = apply_batch(2, [0])
    assert first_files < second_files and len(first_files - third_files) == 1
    reopened_lake = Lake(spark, lake.folder, f"{lake.database}_later")
    counts_df = reopened_lake.sql(
        "SELECT username, count(*) FROM CurrentProfiles GROUP BY username"
    )
    assert_rows_equal(counts_df, [("v0", 170), ("v1", 29), ("v2", 1)])


def test_incomplete_day_waits_for_inputs_and_is_backfilled_in_date_order(
    spark, zone, lake
):
    lake.cleansed(model.OWNED_SETS).create(make_df(spark, facts.COLUMNS, []))

    def run_job():
        job = daily.DailyStar(lake)
        job.start(*map(zone.stream, datasets.DAILY_INPUTS)).awaitTermination()
        return job.result().drop("Price")

    land_daily_inputs(
        zone, jan(4), owned=["a", "b", None], owners=[8], set_name="Tram 4"
    )
    land_file(
        zone,
        datasets.OWNED_PAGES,
        jan(3),
        '{"results": [{"set": {"set_num": "a"}}, null]}',
    )
    assert_rows_equal(
        run_job(), [("a", 8, jan(4)), ("b", 8, jan(4)), (None, 8, jan(4))]
    )
    assert_rows_equal(
        lake.audit(daily.WAITING_TABLE).read(),
        [(jan(3), "Catalog/Sets, Catalog/Themes, Users/Profile")],
    )

    land_daily_inputs(zone, jan(3), owned=["a", None], owners=[7], set_name="Tram 3")
    assert_rows_equal(
        run_job(),
        [("a", 8, jan(3)), (None, 8, jan(3)), ("b", 8, jan(4)), (None, 8, jan(4))],
    )
    assert_rows_equal(lake.audit(daily.WAITING_TABLE).read(), [])
    latest_df = lake.sql(
        "SELECT SetName, user_id, (SELECT max(Date) FROM Date) FROM Sets, Profile"
    )
    assert_rows_equal(latest_df, [("Tram 4", 8, jan(4))])


def apply_daily_batch(
    job, batch_id: int, day: int, set_nums: list, owner: int | None = 7
) -> None:
    """Apply a batch containing all four inputs for one day."""
    rows = {
        "set_drops": {},
        "theme_drops": {},
        "owner_profile": {"user_id": owner},
        "owned_pages": {"results": make_results(*set_nums)},
    }
    input_dfs = [
        make_df(job.lake.spark, SCHEMAS[name], [{"drop_date": jan(day)} | row])
        for name, row in rows.items()
    ]
    job.apply(job.prepare(*input_dfs), batch_id)


def make_fact_df(spark, *set_nums):
    return make_df(
        spark,
        facts.COLUMNS,
        [{"set_num": set_num, "Profile_ID": 1} for set_num in set_nums],
    )


def test_later_batch_scans_pages_once_and_skips_initial_fact_files(
    spark, lake, monkeypatch
):
    lake.cleansed(model.OWNED_SETS).create(make_fact_df(spark, "a", "a"), "starting")
    job = daily.DailyStar(lake)
    apply_daily_batch(job, 0, 2, ["a", "b"])

    reads = []
    original_put_segment = Table.put_segment

    def capture_plan(table, df, segment):
        reads.append((final_plan(df), df.inputFiles()))
        original_put_segment(table, df, segment)

    monkeypatch.setattr(Table, "put_segment", capture_plan)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        apply_daily_batch(job, 1, 3, ["a", "b", "c"])
    ((plan, files),) = reads
    assert plan.count(f"/Arrived/{datasets.OWNED_PAGES}/") == 1
    assert not [file for file in files if "/starting/" in file]
    assert_rows_equal(
        job.result().select("set_num", "Date"),
        [("a", None), ("a", None), ("b", jan(2)), ("c", jan(3))],
    )


def test_null_keys_are_inserted_daily_and_duplicates_preserved_with_out_of_order_days(
    spark, lake
):
    lake.cleansed(model.OWNED_SETS).create(make_fact_df(spark, "a", None))
    job = daily.DailyStar(lake)
    hot_key_values = ["c"] * 25_000
    apply_daily_batch(job, 0, 4, ["a", "b", *hot_key_values, None])
    apply_daily_batch(job, 1, 3, ["b", "b", "", None, None])
    apply_daily_batch(job, 2, 5, [], owner=None)
    expected = {
        None: ["a", None],
        jan(3): ["b", "b", "", None, None],
        jan(4): [*hot_key_values, None],
    }
    assert_rows_equal(
        job.result().drop("Price"),
        [(num, None, day) for day in expected for num in expected[day]],
    )


@pytest.mark.parametrize("write", ["replace", "put_segment"])
def test_running_job_detects_external_fact_writes_between_batches(spark, lake, write):
    lake.cleansed(model.OWNED_SETS).create(make_fact_df(spark, "a"), "starting")
    job = daily.DailyStar(lake)
    apply_daily_batch(job, 0, 2, ["a"])
    external_writer = Lake(spark, lake.folder, f"{lake.database}_other").cleansed(
        model.OWNED_SETS
    )
    getattr(external_writer, write)(make_fact_df(spark, "b"), "starting")
    apply_daily_batch(job, 1, 3, ["a", "b"])
    assert_rows_equal(
        job.result().select("set_num", "Date"), [("a", jan(3)), ("b", None)]
    )
