"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass builds a filter of the hashes that may occur more than once. The second shuffles and
compares only the rows that match the filter; all other rows bypass the shuffle. A false positive
costs one extra shuffled row and never changes the result.

Texts are compared by SHA-256 without normalization, and null text is treated as an empty string.
Each duplicate group keeps the row with the largest ``doc_id``. Null ids sort lowest, and exactly
one row is kept on a tie. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    xxhash64,
)

from setlake.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from setlake.llm.frames import pack_columns, materialize_to_scratch, text_or_empty
from setlake.operators.joins import skew_join
from setlake.operators.ranking import latest_per_key


def find_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``."""
    digests = materialize_to_scratch(
        docs.select(
            "doc_id",
            _digest("text").alias("text_sha256"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    candidates, unique_rows = _split_duplicate_candidates(
        digests, xxhash64("text_sha256"), max_filter_bytes
    )
    sort_key = struct("doc_id", "row_no")
    groups = candidates.groupBy("text_sha256").agg(
        F.max(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    singleton_groups = unique_rows.withColumns(
        {"keeper": sort_key, "group_size": lit(1).cast("bigint")}
    )
    return (
        skew_join(candidates, groups, ["text_sha256"])
        .unionByName(singleton_groups)
        .select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("keeper.row_no") == col("row_no")).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicate_docs(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate ``docs`` by text, preserving all columns. Each task shuffles at most one row per group."""
    candidates, unique_rows = _split_duplicate_candidates(
        pack_columns(docs), xxhash64(text_or_empty("row.text")), max_filter_bytes
    )
    candidates = candidates.withColumn("digest", _digest("row.text"))
    return (
        latest_per_key(candidates, ["digest"], ["row.doc_id"])
        .select("row")
        .union(unique_rows)
        .select("row.*")
    )


def _split_duplicate_candidates(
    rows: DataFrame, hash_col: Column, max_filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    return BloomFilter.of_repeats(rows, hash_col, max_filter_bytes).split(
        rows, hash_col
    )


def _digest(text_col: str) -> Column:
    return sha2(text_or_empty(text_col), 256)
