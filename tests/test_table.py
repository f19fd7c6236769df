from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from setlake.errors import (
    AlreadyExistsError,
    InvalidInputError,
    MissingInputError,
    IncompleteWriteError,
    WriteConflictError,
)
from setlake.sources.lake import Lake
from setlake.sources.storage import scratch_folder
from setlake.sources.table import Table
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    get_file_mtimes,
    make_df,
    to_local_path,
    crash_after_renames,
    settings,
)


@pytest.fixture
def table(spark, lake):
    table = lake.cleansed("Things")
    table.create(make_df(spark, "id int, name string", [(1, "old")]))
    return table


def reopen_table(spark, lake) -> Table:
    """Reopen the table in another database to simulate a new application without a persistent catalog."""
    return Lake(spark, lake.folder, f"{lake.database}_later").cleansed("Things")


def test_create_registers_external_table_at_location(spark, table):
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    assert_rows_equal(spark.sql(f"SELECT * FROM {table.name}"), [(1, "old")])
    assert all("/cleansed/Things/" in file for file in table.read().inputFiles())


def test_create_raises_if_table_exists(table):
    with pytest.raises(AlreadyExistsError):
        table.create(table.read())


def test_create_raises_if_name_is_registered_at_another_location(
    spark, table, tmp_path
):
    with pytest.raises(AlreadyExistsError):
        Table(spark, table.name, tmp_path).create(spark.range(3))
    assert_rows_equal(table.read(), [(1, "old")])
    assert not get_file_mtimes(tmp_path)


def test_read_raises_if_table_is_missing(lake):
    with pytest.raises(MissingInputError):
        lake.cleansed("Nothing").read()


def test_replace_matches_columns_by_name(spark, table):
    table.replace(make_df(spark, "name string, id int", [("new", 2)]))
    assert_rows_equal(spark.table(table.name), [(2, "new")])


def test_replace_preserves_catalog_metadata(spark, table):
    spark.sql(f"COMMENT ON TABLE {table.name} IS 'kept'")
    table.replace(make_df(spark, "name string, id int", [("new", 2)]))
    assert spark.catalog.getTable(table.name).description == "kept"


def test_replace_from_same_table_does_not_affect_existing_readers(table):
    snapshot_df = table.read()
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert_rows_equal(table.read(), [(2, "old")])
    assert_rows_equal(snapshot_df, [(1, "old")])


def test_readers_see_old_rows_until_replace_commits(spark, table):
    pre_commit_rows = []
    table.replace(
        table.read().limit(0),
        before_switch=lambda: pre_commit_rows.extend(spark.table(table.name).collect()),
    )
    assert_rows_equal(pre_commit_rows, [(1, "old")])
    assert_rows_equal(table.read(), [])


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_leaves_table_unchanged(spark, lake, table, write):
    failing_col = when(col("id") == 99, raise_error("disk on fire")).otherwise("x")
    with pytest.raises(Exception, match="disk on fire"):
        write(
            table,
            spark.range(100).select(col("id").cast("int"), failing_col.alias("name")),
            "doomed",
        )
    assert_rows_equal(table.read(), [(1, "old")])
    assert_rows_equal(reopen_table(spark, lake).read(), [(1, "old")])


def test_replace_rejects_schema_change_unless_allowed(spark, table):
    with pytest.raises(InvalidInputError):
        table.replace(spark.range(1))
    table.replace(spark.range(1), new_schema=True)
    assert spark.table(table.name).dtypes == [("id", "bigint")]


def test_append_is_idempotent_per_segment(spark, table):
    for segment in ("monday", "monday", "tuesday"):
        table.append(make_df(spark, "name string, id int", [(None, None)]), segment)
    assert_rows_equal(spark.table(table.name), [(1, "old"), (None, None), (None, None)])


def test_add_columns_persists_across_catalogs_without_rewriting_files(
    spark, lake, table
):
    mtimes_before = get_file_mtimes(table.location)
    for _ in range(2):
        table.add_columns("price decimal(10,2)")
    assert mtimes_before.items() <= get_file_mtimes(table.location).items()

    reopened_table = reopen_table(spark, lake)
    reopened_table.append(
        make_df(
            spark,
            "id int, name string, price decimal(10,2)",
            [(2, "new", Decimal("1.50"))],
        ),
        "wide",
    )
    assert_rows_equal(
        reopened_table.read(), [(1, "old", None), (2, "new", Decimal("1.50"))]
    )


def test_writes_from_another_application_are_visible(spark, lake, table):
    reopened_table = reopen_table(spark, lake)
    reopened_table.replace(make_df(spark, "id int, name string", [(2, "new")]))
    assert_rows_equal(table.read(), [(2, "new")])
    reopened_table.append(make_df(spark, "id int, name string", [(3, "newer")]), "more")
    assert_rows_equal(table.read(), [(2, "new"), (3, "newer")])


def test_replace_raises_conflict_and_preserves_concurrent_append(spark, lake, table):
    def append_concurrently():
        reopen_table(spark, lake).append(
            make_df(spark, "id int, name string", [(2, "new")]), "more"
        )

    with pytest.raises(WriteConflictError):
        table.replace(
            table.read().withColumn("name", lit("lost")),
            before_switch=append_concurrently,
        )
    assert_rows_equal(table.read(), [(1, "old"), (2, "new")])


@pytest.mark.parametrize("n_renames", [1, 2, 3, 4])
def test_recover_completes_segment_overwrite_after_crash_at_any_rename(
    spark, lake, table, n_renames
):
    table.append(make_df(spark, "id int, name string", [(2, "kept")]), "other")
    updates_df = make_df(
        spark,
        "id int, name string, segment string",
        [(1, "new", "snapshot"), (3, "added", "third")],
    )
    with crash_after_renames(n_renames), pytest.raises(SimulatedCrash):
        table.overwrite_segments(updates_df)
    with pytest.raises(IncompleteWriteError):
        table.read()
    reopen_table(spark, lake).recover()
    assert_rows_equal(table.read(), [(1, "new"), (2, "kept"), (3, "added")])


def test_extend_segments_retry_after_crash_adds_only_missing_rows(spark, table):
    batch_df = make_df(
        spark,
        "id int, name string, segment string",
        [(2, "b", "even"), (3, "c", "odd")],
    )
    with crash_after_renames(n_renames=1), pytest.raises(SimulatedCrash):
        table.extend_segments(batch_df, "monday")
    table.extend_segments(batch_df, "monday")
    assert_rows_equal(table.read(), [(1, "old"), (2, "b"), (3, "c")])
    assert_rows_equal(
        table.read_segments(["odd", "absent"], "id int, name string"), [(3, "c")]
    )


def test_deleting_all_rows_preserves_schema_across_catalogs(spark, lake, table):
    table.exchange(
        table.entries(table.segments()),
        table.read_with_places().drop("file").filter("id < 0"),
    )
    assert reopen_table(spark, lake).read().dtypes == [
        ("id", "int"),
        ("name", "string"),
    ]
    assert_rows_equal(table.read(), [])


def test_leftovers_returns_all_unreferenced_directories(spark, table):
    assert table.leftovers() == []
    table.replace(table.read())
    table.overwrite_segments(table.read().withColumn("segment", lit("snapshot")))
    stale_files = {
        file for directory in table.leftovers() for file in get_file_mtimes(directory)
    }
    active_files = {
        file
        for file in get_file_mtimes(table.location).keys() - stale_files
        if file.suffix == ".parquet"
    }
    assert active_files == {to_local_path(file) for file in table.read().inputFiles()}


def test_sql_resolves_temp_views_and_tables_from_previous_application(
    spark, lake, table
):
    lake.quarantine("Some/Things").create(spark.range(3))
    spark.range(2).createOrReplaceTempView("wanted")
    reopened_lake = Lake(spark, lake.folder, f"{lake.database}_later")
    joined_df = reopened_lake.sql(
        "SELECT * FROM quarantine_Some_Things JOIN wanted USING (id) LEFT JOIN Things USING (id)"
    )
    assert_rows_equal(joined_df, [(0, None), (1, "old")])
    assert spark.catalog.currentDatabase() == "default"


def test_location_supports_spaces_and_quotes(spark, tmp_path):
    for row_count in (1, 2):
        Lake(spark, tmp_path / "it's a lake", "odd_place").cleansed("Things").replace(
            spark.range(row_count)
        )
    assert spark.table("odd_place.Things").count() == 2


def test_scratch_folder_is_under_shared_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert str(scratch_folder(spark)).startswith(f"{tmp_path}/")
