import pytest

from setlake.landing.evolution import EvolvingTables
from setlake.sources.datasets import Dataset
from tests.helpers import assert_rows_equal, make_df, jan

FILES = {
    2: "code,size\n007,1\n",
    3: "size,Shade,code\n2,red,8\n3\n",
    4: "code,size,shade,root\nx9,2.5,TRUE,\n",
}


def files(spark, days):
    rows = [(f"r/Catalog/Colors/2025/01/0{day}/c.csv", FILES[day]) for day in days]
    return make_df(spark, "path string, content string", rows)


def test_new_columns_are_appended_without_rewriting(spark, lake):
    tables = EvolvingTables(lake)
    colors = lake.curated_history(Dataset("Catalog", "Colors"))
    for days in ([2], [2, 3], [2, 3]):
        tables.load(files(spark, days))
    assert len(colors.versions()) == 1
    assert_rows_equal(
        colors.read().select("drop_date", "code", "Shade"),
        [(jan(2), 7, None), (jan(3), 8, "red")],
    )
    assert_rows_equal(
        tables.quarantine.read(), [("r/Catalog/Colors/2025/01/03/c.csv", "3")]
    )


@pytest.mark.parametrize("loads", [[[2, 3, 4]], [[], [2], [3], [4]], [[4], [2, 3]]])
def test_any_load_order_matches_single_load_and_preserves_leading_zeros(
    spark, lake, loads
):
    tables = EvolvingTables(lake)
    for days in loads:
        tables.load(files(spark, days))
    assert_rows_equal(
        tables.summary().drop("dataset"),
        [
            ("code", "string", jan(2), 3, 3),
            ("size", "double", jan(2), 3, 3),
            ("Shade", "string", jan(3), 3, 1),
            ("shade", "boolean", jan(4), 3, 1),
            ("root", "string", jan(4), 3, 0),
        ],
    )
    assert_rows_equal(
        lake.sql("SELECT root, code FROM history_Catalog_Colors"),
        [("r", "007"), ("r", "8"), ("r", "x9")],
    )
