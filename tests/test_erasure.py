import pytest

from setlake.errors import IncompleteErasureError
from setlake.plans.erasure import PersonalTable, erase_accounts
from setlake.sources.lake import Lake
from tests.helpers import assert_rows_equal, get_file_mtimes, make_df


def personal_tables(lake):
    return {
        name: PersonalTable(lake.cleansed(name), "owner")
        for name in ("Notes", "Wishes")
    }


@pytest.fixture
def tables(spark, lake):
    for table, _ in personal_tables(lake).values():
        table.create(
            make_df(
                spark,
                "note string, owner bigint",
                [("a", 1), ("a", 1), ("b", 2), ("c", None)],
            )
        )
        table.replace(table.read())
    return personal_tables(lake)


def test_versions_from_another_run_are_reported_but_not_deleted(spark, lake, tables):
    later_lake = Lake(spark, lake.folder, f"{lake.database}_later")
    mtimes_before = get_file_mtimes(lake.folder)
    with pytest.raises(IncompleteErasureError, match="Notes/v00000002"):
        erase_accounts(
            later_lake,
            make_df(spark, "user_id bigint", [(1,)]),
            personal_tables(later_lake),
        )
    assert mtimes_before.items() <= get_file_mtimes(lake.folder).items()
    assert_rows_equal(later_lake.cleansed("Wishes").read(), [("b", 2), ("c", None)])
