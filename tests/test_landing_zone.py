import pytest
from pyspark.sql.functions import col, explode

from setlake.errors import AlreadyExistsError, InvalidInputError, MissingInputError
from setlake.functions.paths import expected_file_name
from setlake.landing.manifest import build_file_manifest
from setlake.sources import datasets
from setlake.sources.archive import FEED_TABLES, Archive
from setlake.sources.datasets import Dataset
from setlake.sources.landing_zone import list_files
from tests.helpers import (
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    make_df,
    jan,
    land_daily_inputs,
    land_file,
    settings,
)

FILE_NAMES = [
    ("Catalog", "Sets", "sets.csv"),
    ("Catalog", "Inventories", "inventories.csv"),
    ("Catalog", "InventoryParts", "inventory_parts.csv"),
    ("Catalog", "Inventory", "inventory_.csv"),
    ("Catalog", "MyInventory", "myinvento_ry.csv"),
    ("Catalog", "PieceGroups", "piecegroups.csv"),
    ("Users", "Profile", "profile.json"),
]


def test_loads_and_manifests_use_same_file_naming_rule(spark):
    assert [
        (source, name, Dataset(source, name).file_name)
        for source, name, _ in FILE_NAMES
    ] == FILE_NAMES
    names_df = make_df(spark, "source string, name string, file string", FILE_NAMES)
    assert_rows_equal(
        names_df.withColumn("file", expected_file_name(col("source"), col("name"))),
        FILE_NAMES,
    )


@pytest.mark.parametrize("dataset", FEED_TABLES, ids=FEED_TABLES.values())
def test_feed_round_trip_preserves_schema_and_values(spark, zone, messy_dir, dataset):
    df = Archive(spark, messy_dir).table(FEED_TABLES[dataset])
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        zone.land(dataset, jan(2), df.repartition(3))
        assert zone.read(dataset, jan(2)).dtypes == df.dtypes
        assert_rows_equal(zone.read(dataset, jan(2)), df)


def test_csv_round_trip_preserves_edge_case_text_in_first_and_last_column(spark, zone):
    dataset = Dataset("Catalog", "Notes", "first string, n int, last string")
    rows = [(text, n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, None, None)
    ]
    zone.land(dataset, jan(2), make_df(spark, dataset.schema, rows))
    assert_rows_equal(zone.read(dataset, jan(2)), rows)


def test_empty_input_writes_no_file_but_dataset_is_discovered(spark, zone):
    zone.land(datasets.THEMES, jan(2), make_df(spark, datasets.THEMES.schema, []))
    assert zone.datasets() == [datasets.THEMES]
    with pytest.raises(MissingInputError, match="Catalog/Themes/2025/01/02/themes.csv"):
        zone.require(zone.datasets(), jan(2))


def test_single_write_partitions_rows_by_date(spark, zone):
    rows = [(n, jan(day), n, "Town", None) for n, day in enumerate([2, 4, 4])]
    zone.land(
        datasets.THEMES, col("drop_date"), make_df(spark, datasets.THEMES.schema, rows)
    )
    assert_rows_equal(zone.read(datasets.THEMES, jan(2)), rows[:1])
    assert zone.missing([datasets.THEMES], jan(3)) == [datasets.THEMES]
    assert_rows_equal(zone.read(datasets.THEMES, jan(4)), rows[1:])


def test_landed_file_is_never_overwritten(spark, zone):
    land_daily_inputs(zone, jan(2))
    with pytest.raises(AlreadyExistsError):
        zone.land(datasets.THEMES, jan(2), spark.range(1))


def test_csv_columns_are_typed_by_header_name(zone):
    text = '\N{BYTE ORDER MARK}name,extra,id,parent_id\r\n007,01,3,""\r\n'
    land_file(zone, datasets.THEMES, jan(2), text)
    df = zone.read(datasets.THEMES, jan(2))
    assert df.first().asDict() == {
        "name": "007",
        "extra": "01",
        "id": 3,
        "parent_id": None,
    }


def test_header_missing_required_column_is_rejected(zone):
    land_file(zone, datasets.THEMES, jan(2), "id,title\n1,Town\n")
    with pytest.raises(InvalidInputError, match="name"):
        zone.read(datasets.THEMES, jan(2))


# These test files are intentionally malformed.
@pytest.mark.parametrize(
    "dataset, text",
    [
        (datasets.THEMES, "id,name\nten,Town\n"),
        (datasets.THEMES, "id,name\n1,Town,surplus\n"),
        (datasets.OWNER_PROFILE, '{\n  "user_id": 1\n}\n'),
    ],
)
def test_read_fails_on_malformed_record(zone, dataset, text):
    land_file(zone, dataset, jan(2), text)
    with pytest.raises(
        Exception, match="expects bigint|3 fields instead of 2|FAILED_READ_FILE"
    ):
        zone.read(dataset, jan(2)).collect()


def test_empty_array_keeps_nested_schema(zone):
    land_file(zone, datasets.OWNED_PAGES, jan(2), '{"results": []}')
    assert_rows_equal(
        zone.read(datasets.OWNED_PAGES, jan(2)).select(explode("results.set.set_num")),
        [],
    )


def test_undeclared_json_fields_are_preserved_at_any_depth(zone):
    text = '{"next": "page 2", "results": [{"quantity": 1, "set": {"set_num": "a", "sizes": [2, 4]}}]}'
    land_file(zone, datasets.OWNED_PAGES, jan(2), text)
    df = zone.read(datasets.OWNED_PAGES, jan(2)).select(
        "next", "results.quantity", "results.set.sizes"
    )
    assert dict(df.dtypes)["quantity"] == "array<int>"
    assert_rows_equal(df, [("page 2", [1], [[2, 4]])])


def test_unknown_datasets_are_discovered_with_inferred_schemas(zone):
    colors = Dataset("Catalog", "Colors")
    badges = Dataset("Users", "Badges")
    land_file(zone, colors, jan(2), "id,name\n1,Red\n")
    land_file(zone, badges, jan(2), '{"earned": [{"level": 2}]}')
    assert zone.datasets() == [badges, colors]
    assert zone.read(colors, jan(2)).dtypes == [("id", "int"), ("name", "string")]
    assert zone.read(badges, jan(2)).dtypes == [
        ("earned", "array<struct<level:bigint>>")
    ]


def test_list_files_returns_landing_zone_files_as_dataframe(spark, zone, tmp_path):
    land_file(zone, datasets.THEMES, jan(2), "id,name\n1,Tön\n")
    (tmp_path / "a photo.jpg").write_bytes(b"\xff\xd8")
    files_df = list_files(spark, tmp_path)
    assert_rows_equal(
        files_df.select("path", "size_bytes", "content"),
        [
            ("landing/Catalog/Themes/2025/01/02/themes.csv", 15, "id,name\n1,Tön\n"),
            ("a photo.jpg", 2, None),
        ],
    )
    assert_rows_equal(
        build_file_manifest(files_df).select("root", "drop_date"),
        [("landing", jan(2)), (None, None)],
    )
