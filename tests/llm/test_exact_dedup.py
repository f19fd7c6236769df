import random

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when, xxhash64

from setlake.llm import queries
from setlake.llm.bloom import BloomFilter
from setlake.llm.exact_dedup import find_duplicate_groups, drop_duplicate_docs
from setlake.query_index import load_equivalent_sql
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    with_clashing_columns,
)

EDGE_CASE_ROWS = [
    *[
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (4, "a "),
        (5, None),
        (6, ""),
        (None, "a"),
        (None, "alone"),
    ],
    *[
        (7, "x" * 2_000_000),
        (8, "x" * 2_000_000),
        (9, "x" * 2_000_000 + "y"),
        (3, "same id, other text"),
    ],
]


def run_reference_sql(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        return conn.sql(load_equivalent_sql(queries.exact_copies)).to_arrow_table()


def test_sample_matches_reference_sql(spark, sample_dir):
    groups = queries.exact_copies(spark, sample_dir)
    assert_rows_equal(
        groups, run_reference_sql(queries.read_table(spark, sample_dir, "documents"))
    )
    assert_no_python_udfs(groups)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert_rows_equal(
        find_duplicate_groups(docs), run_reference_sql(docs.select("doc_id", "text"))
    )
    deduplicated_df = drop_duplicate_docs(docs)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(2,), (3,), (3,), (4,), (6,), (None,), (8,), (9,)],
    )
    assert_columns_preserved(deduplicated_df, docs)
    assert_no_python_udfs(deduplicated_df)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert find_duplicate_groups(docs).isEmpty() and drop_duplicate_docs(docs).isEmpty()


def test_saturated_bloom_filter_does_not_change_results(spark):
    rng = random.Random(0)
    docs = documents(spark, [str(rng.randrange(40_000)) for _ in range(40_000)])
    assert_rows_equal(
        find_duplicate_groups(docs, max_filter_bytes=1), run_reference_sql(docs)
    )


@pytest.mark.parametrize("max_bytes, false_share", [(1 << 20, 0.01), (1 << 15, 0.1)])
def test_bloom_filter_flags_all_duplicates_with_bounded_false_positive_rate(
    spark, max_bytes, false_share
):
    df = spark.range(30_000).select(
        when(col("id") < 10_000, col("id") % 500).otherwise(col("id")).alias("n")
    )
    bloom = BloomFilter.of_repeats(df, xxhash64("n"), max_bytes)
    candidates_df, unique_df = bloom.split(df, xxhash64("n"))
    assert bloom.blocks.select(F.sum(length("bitmap"))).first()[0] <= max_bytes
    assert unique_df.filter("n < 500").isEmpty()
    assert (
        10_000
        <= candidates_df.count()
        == 30_000 - unique_df.count()
        <= 10_000 + false_share * 20_000
    )
