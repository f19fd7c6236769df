import json

import pytest

from setlake import cli
from setlake.cli.commands import STREAM_JOBS
from setlake.sources import datasets
from tests.helpers import (
    assert_rows_equal,
    at,
    get_file_mtimes,
    make_df,
    jan,
    make_results,
    land_daily_inputs,
    land_file,
)


@pytest.fixture
def run(zone, lake):
    def run_cli(*args, landing=zone.folder):
        lake_args = ["--lake", str(lake.folder), "--database", lake.database]
        return cli.main(
            [*args, *lake_args, *(["--landing", str(landing)] if landing else [])]
        )

    return run_cli


def test_sql_creates_table_and_overwrites_it_from_itself_by_column_name(lake, run):
    for query in (
        "SELECT 1 AS id, 'a' AS name",
        "SELECT upper(name) AS name, id FROM Things",
    ):
        assert run("sql", query, "--into", "Things", landing=None) == 0
    assert_rows_equal(lake.cleansed("Things").read(), [(1, "A")])


def test_read_only_commands_do_not_modify_lake(zone, lake, run, capsys):
    for day in (2, 3):
        land_daily_inputs(zone, jan(day))
    assert run("full-load", "--date", "2025-01-02") == 0
    mtimes_before = get_file_mtimes(lake.folder)
    assert run("preview", "--date", "2025-01-03") == 0
    assert run("tables", landing=None) == 0
    assert (
        run(
            "sql",
            "SELECT upper(Theme) FROM OwnedSets JOIN Sets ON set_num = SetNumber",
            landing=None,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "n_inserted" in stdout
        and "curated_Catalog_Themes" in stdout
        and "TOWN" in stdout
    )
    assert get_file_mtimes(lake.folder) == mtimes_before


def test_missing_input_prints_error_and_exits_nonzero(run, capsys):
    assert run("full-load", "--date", "2025-01-02") == 1
    assert "Catalog/Sets/2025/01/02/sets.csv" in capsys.readouterr().err


def test_every_streaming_job_reads_from_landing_zone(zone, lake, run, tmp_path):
    metadata = {
        "drop_date": "2025-01-02",
        "user_id": 7,
        "fetched_at": "2025-01-02T10:00:00Z",
    }
    land_daily_inputs(zone, jan(2))
    land_file(
        zone,
        datasets.SETS,
        jan(2),
        "drop_date,set_num,name,year,theme_id,num_parts,img_url\n2025-01-02,a,,,,,",
    )
    land_file(
        zone,
        datasets.OWNED_PAGES,
        jan(2),
        json.dumps({"results": make_results("a"), **metadata}),
    )
    assert run("full-load", "--date", "2025-01-02", "--many-owners") == 0
    land_file(
        zone,
        datasets.OWNED_PAGES,
        jan(2),
        json.dumps({"page_id": 1, "results": make_results("b"), **metadata}),
    )
    land_file(
        zone, datasets.ACCOUNT_PROFILES, jan(2), json.dumps({"fetch_id": 1, **metadata})
    )
    for name, job in STREAM_JOBS.items():
        assert (
            run(
                "stream",
                name,
                landing=tmp_path if name == "landing_readiness" else zone.folder,
            )
            == 0
        )
        assert job(lake).result().count() == (
            2 if name in ("fact_merge", "daily_star") else 1
        ), name


def test_query_writes_result_to_output_path(spark, messy_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "star_integrity", "--archive", messy_dir, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 3


def test_query_accepts_parameters_as_options(messy_dir, lake, run):
    date_args = ["--load-dates", "2025-01-06", "2025-01-08"]
    assert (
        run(
            "query",
            "fact_merge_insert_only",
            "--archive",
            messy_dir,
            *date_args,
            landing=None,
        )
        == 0
    )
    assert lake.cleansed("OwnedSets").segments() == [
        "load-2025-01-06",
        "load-2025-01-08",
        "snapshot",
    ]


def test_curate_supports_custom_source_output_format_and_quarantine(
    spark, zone, lake, run, tmp_path
):
    config_path = tmp_path / "sources.json"
    csv_path = tmp_path / "landing/Shop/Prices/2025/01/02/list.csv"
    config_path.write_text(
        json.dumps(
            {"Shop": {"file_format": "csv", "file_names": {"Prices": "list.csv"}}}
        )
    )
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("cents,at\n5,2025-01-02T00:00:00Z\nshort\n")
    assert (
        run(
            "curate",
            "--date",
            "2025-01-02",
            "--sources",
            str(config_path),
            "--format",
            "orc",
            "--quarantine",
        )
        == 0
    )
    assert_rows_equal(spark.table(f"{lake.database}.curated_Shop_Prices"), [(5, at(2))])
    assert_rows_equal(
        spark.table(f"{lake.database}.audit_Loads").select("n_rows", "n_quarantined"),
        [(1, 1)],
    )


def test_multi_zone_refresh_and_erase_commands(
    spark, zone, lake, run, tmp_path, tmp_path_factory, capsys
):
    land_daily_inputs(zone, jan(2))
    assert run("first-stars", landing=tmp_path) == run("evolve", landing=tmp_path) == 0
    assert (
        run("refresh", "Owners", "SELECT * FROM profiles", "--date", "2025-01-02") == 0
    )
    result_df = lake.sql(
        "SELECT SetName, name, user_id FROM SetsByRoot, history_Catalog_Themes, Owners"
    )
    assert_rows_equal(result_df, [("Tram", "Town", 7)])

    accounts_path = str(tmp_path_factory.mktemp("closed") / "accounts")
    make_df(spark, "user_id bigint", [(7,)]).write.parquet(accounts_path)
    assert run("erase", accounts_path, "Owners.user_id", landing=None) == 1
    assert (
        lake.cleansed("Owners").read().isEmpty()
        and "Owners/v00000001" in capsys.readouterr().err
    )
