"""Test that merge cost scales with the amount of changed data."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from setlake.operators.materialize import materialized
from setlake.sources import merging
from setlake.sources.archive import SCHEMAS
from setlake.star import facts
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    get_file_mtimes,
    final_plan,
    make_df,
    jan,
    crash_after_renames,
    settings,
)

PRICE = Decimal("9.99")


@pytest.fixture
def fact(spark, lake):
    df = spark.range(40_000, numPartitions=8).withColumn(
        "set_num", col("id").cast("string")
    )
    table = lake.cleansed("OwnedSets")
    table.create(df.select(facts.fact_columns(col("id"), jan(2))))
    return table


def apply_sample_prices(lake, fact):
    entries = [(n, n, str(n), None, PRICE, at(3), at(3)) for n in (5, 50_000)]
    facts.apply_price_entries(
        fact,
        make_df(lake.spark, SCHEMAS["price_entries"], entries),
        lake.quarantine("Entries"),
    )


def test_merge_rewrites_only_affected_file_and_is_idempotent(lake, fact):
    files_before = set(fact.read().inputFiles())
    apply_sample_prices(lake, fact)
    assert len(files_before - set(fact.read().inputFiles())) == 1
    mtimes_after_merge = get_file_mtimes(fact.location)
    apply_sample_prices(lake, fact)
    assert get_file_mtimes(fact.location) == mtimes_after_merge


def test_small_merge_does_not_shuffle_fact_table(spark, fact, monkeypatch):
    plans = []
    source_df = fact.read().filter("Profile_ID < 3")
    monkeypatch.setattr(
        merging,
        "materialized",
        lambda df: plans.append(final_plan(df)) or materialized(df),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        merging.merge_into(fact, source_df, facts.OWNER_SET_KEYS, "nothing new")
    assert len(plans) == 2 and "Exchange hashpartitioning" not in "".join(plans)


@pytest.mark.parametrize("n_renames", [1, 2, 3, 4])
def test_merge_retry_recovers_from_crash_at_any_rename(lake, fact, n_renames):
    with crash_after_renames(n_renames), pytest.raises(SimulatedCrash):
        apply_sample_prices(lake, fact)
    apply_sample_prices(lake, fact)
    assert fact.read().count() == 40_001
    assert_rows_equal(
        fact.read().filter("Price > 0"),
        [("5", 5, jan(2), PRICE), ("50000", 50_000, None, PRICE)],
    )
