"""Queries that apply the corpus operators, with production parameters, to the full tables in a corpus directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from setlake.llm import bpe, mixing, pii, quality, warc
from setlake.llm.embedding_dedup import find_near_duplicate_vectors
from setlake.llm.exact_dedup import find_duplicate_groups
from setlake.llm.frames import text_or_empty
from setlake.llm.line_dedup import dedup_lines
from setlake.llm.simhash_dedup import find_near_duplicate_groups
from setlake.llm.token_counts import fit_to_budget
from setlake.llm.vocabulary import load_vocabulary
from setlake.operators.spreading import ensure_parallelism

COUNTING_TOKENIZER = "word_bpe_49k.json"
ENCODING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_DISTANCE = 2
MIN_COSINE = 0.9
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2

# Schedules of (training position, weight) knots, assigned to sources round-robin. Their integrals are 3, 1 and 2:
# the first decays, the second ramps up, and the third peaks in the middle of training.
MIX_CURRICULUM = (((0, 4), (1, 2)), ((0, 0.5), (1, 1.5)), ((0, 1), (0.5, 3), (1, 1)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, context overflow flag, and longest prefix length that fits."""
    token_stats = fit_to_budget(
        "text", load_vocabulary(COUNTING_TOKENIZER, tokenizer_dir), CONTEXT_TOKENS
    )
    n_bytes = octet_length(text_or_empty("text")).cast("bigint")
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    return docs.select(
        "doc_id", n_bytes.alias("n_bytes"), token_stats.alias("fit")
    ).select(
        "doc_id",
        "n_bytes",
        "fit.n_tokens",
        (col("fit.n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fit.fit_chars",
        "fit.fit_tokens",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and which member is kept (the one with the largest id)."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")
    return tokenize_documents(docs, tokenizer_dir).drop("token_ids")


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``token_ids`` for each row, with the token count and digests for comparing runs."""
    vocabulary = load_vocabulary(ENCODING_TOKENIZER, tokenizer_dir)
    encoded = docs.select(
        "doc_id", *carried, bpe.round_trip("text", vocabulary).alias("tokens")
    )
    return encoded.select("doc_id", *carried, "tokens.*").select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
        *carried,
    )


def simhash_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its near-duplicate group, linked by Hamming distances of at most 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SIMHASH_SHINGLE_WORDS,
        SIMHASH_MAX_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity >= 0.9), its group, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing exact and near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def archive_derivatives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Derive metadata and text records for all responses in a directory of WARC files."""
    return warc.derive_records(warc.read_records(spark, archive_dir))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against those labelled high quality, and whether resampling keeps it."""
    return resample_by_labels(read_table(spark, data_dir, "documents"), data_dir).drop(
        "text_hash"
    )


def resample_by_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    positive_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        col("quality") == 1
    )
    return quality.resample(docs, quality.fit_log_ratios(docs, positive_labels))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the four base kinds, plus all spans and their scores."""
    doc_spans = read_table(spark, data_dir, "documents").select(
        "doc_id", pii.find_spans("text").alias("found")
    )
    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(pii.format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        pii.format_spans(col("found")).alias("spans"),
        array_join(col("found.score").cast("array<string>"), ",").alias("scores"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first and last training positions, ordered by first position."""
    plan = build_curriculum_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def build_curriculum_plan(docs: DataFrame) -> DataFrame:
    schedule_rule = mixing.round_robin_schedules(
        *(mixing.schedule(*knots) for knots in MIX_CURRICULUM)
    )
    return mixing.plan_mix(docs, schedule_rule, MIX_BUDGET, MIX_MAX_EPOCHS)
