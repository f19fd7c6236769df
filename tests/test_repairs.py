from decimal import Decimal

from setlake.quality import repairs
from tests.helpers import assert_rows_equal, make_df


def test_unmatched_set_numbers_get_error_type_and_at_most_one_suggestion(spark):
    catalog_nums = ["kx1-1", "20-1", "20-2", "30-1", "40", "40-1"]
    fact_nums = ["kx1-1", "KX1-1 ", "KX1-1 ", "20", "30", " 40", "99-1", None]
    facts_df, sets_df = (
        make_df(spark, "set_num string", zip(set_nums))
        for set_nums in (fact_nums, catalog_nums)
    )
    assert_rows_equal(
        repairs.suggest_set_numbers(facts_df, sets_df),
        [
            ("KX1-1 ", 2, "miswritten", "kx1-1"),
            (" 40", 1, "miswritten", "40"),
            ("30", 1, "cut_short", "30-1"),
            ("20", 1, "ambiguous", None),
            ("99-1", 1, "unknown", None),
        ],
    )


def test_price_outliers_require_minimum_sample_size(spark):
    prices_by_set = {
        "a": ["0.50", "10.00", "11.00", "1000.00", "0.00", "-5.00"],
        "b": ["10.00", "1000.00"],
    }
    rows = [
        (set_num, Decimal(price))
        for set_num, prices in prices_by_set.items()
        for price in prices
    ]
    outliers_df = repairs.find_price_outliers(
        make_df(spark, "set_num string, price decimal(10,2)", rows), factor=20
    )
    assert_rows_equal(
        outliers_df,
        [("a", Decimal(price), Decimal("10.00"), 4) for price in ("0.50", "1000.00")],
    )
