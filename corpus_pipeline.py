"""Pipeline that converts raw documents to token IDs in training order.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Each stage's output is materialized to Parquet, so losing an executor only recomputes part of one
stage. See the individual stages for how nulls, ties, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from setlake.llm import exact_dedup, mixing, quality, queries, simhash_dedup
from setlake.llm.frames import materialize_to_scratch
from setlake.session import build_session


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, using those labelled good as the target distribution.

    Null and empty texts get a neutral weight. If no document is labelled good, all documents are kept.
    """
    return quality.drop_rejected(docs, queries.resample_by_labels(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ID. Null text is treated as empty."""
    return exact_dedup.drop_duplicate_docs(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping exactly one row with the smallest ID. Texts with no words form one cluster."""
    return simhash_dedup.drop_near_duplicate_docs(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum, each at most twice, and return them in training order.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return mixing.apply_mix_plan(docs, queries.build_curriculum_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode each row, returning token IDs, token count and both digests. Null text is treated as empty.

    ``training_row`` is the row's index in the previous stage's write order.
    """
    return queries.tokenize_documents(
        mixing.with_write_order_index(docs), carried=["training_row"]
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory, which must also contain ``labels``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_scratch(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="From raw documents to token ids in training order."
    )
    parser.add_argument("tables", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)
