"""Test that every query with equivalent SQL returns the same columns, types and rows as that SQL."""

import pytest
from setlake.query_index import discover_queries, load_equivalent_sql
from tests.helpers import assert_matches_sql, settings

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if load_equivalent_sql(query)]

# Results must not depend on these settings, so the messy archive tests use a non-default value for each.
UNUSUAL_SESSION = {
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(data_dir)),
        data_dir,
        load_equivalent_sql(QUERIES[name]),
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_archive(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.001")


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_messy_archive(spark, messy_dir, name):
    with settings(spark, UNUSUAL_SESSION):
        assert_query_matches_sql(spark, name, messy_dir)
