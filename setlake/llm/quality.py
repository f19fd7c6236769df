"""Select high-quality documents by importance resampling (Xie et al., NeurIPS 2023).

Two generative models of hashed unigrams and bigrams are fitted: one to known high-quality target
text, and one to the whole raw corpus. A document's importance weight is its likelihood ratio under
the two models. Adding Gumbel noise to the log weights and taking the top ``k`` samples ``k``
documents without replacement, in proportion to their weights.

Tokens are case-sensitive runs of word characters or of punctuation. A token equal to the previous
one is replaced with a repeat marker, so consecutive repetition is a single feature for all words.

Null or empty text has no n-grams and gets the neutral weight 1. Rows with the same id and text get the
same noise, and all rows tied with the ``k``-th are selected. With no target text, all weights are 1.
Empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from setlake.llm.batches import (
    sizes_to_offsets,
    find_run_offsets,
    splitmix64_finalize,
    iter_text_chunks,
)
from setlake.llm.bloom import BloomFilter
from setlake.llm.frames import (
    apply_arrow_udf,
    document_key,
    limit_arrow_batch_size,
    pack_columns,
    materialize_to_scratch,
)
from setlake.operators.joins import anti_join
from setlake.operators.ranking import rank_all

_CHUNK_BYTES = 1 << 20
_SPACE, _WORD, _PUNCTUATION = range(3)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if bytes([byte]).isspace()
        else _WORD if byte > 0x7F or chr(byte).isalnum() else _PUNCTUATION
    )
    for byte in range(256)
)
_HASH_BASE = 0x9E3779B97F4A7C15
_REPEAT_MARKER = 1


def fit_log_ratios(
    docs: DataFrame,
    target_ids: DataFrame,
    n_buckets: int = 1 << 16,
    max_target_docs: int = 200_000,
    prior_count: float = 5.0,
) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each n-gram bucket.

    The raw model is fitted on all of ``docs``. The target model is fitted on documents whose ``doc_id``
    is in ``target_ids``, deterministically sampled to at most ``max_target_docs`` ids to bound the
    broadcast size. Both are counted in a single scan, and only per-bucket counts are shuffled. The target
    model is smoothed towards the raw model by ``prior_count``, so rare n-grams get a log ratio near zero.
    """
    limit_arrow_batch_size(docs.sparkSession)
    distinct_ids = (
        target_ids.select(col("doc_id").alias("target_id")).dropna().distinct()
    )
    sampled_ids = distinct_ids.orderBy(xxhash64("target_id"), "target_id").limit(
        max_target_docs
    )
    flagged_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ids), col("doc_id") == col("target_id"), "left"
    )
    partial_counts = flagged_docs.select(
        "text", col("target_id").isNotNull().alias("is_target")
    ).mapInArrow(
        lambda batches: _count_buckets(batches, n_buckets),
        "bucket bigint, raw bigint, target bigint",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in totals.columns
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(n_buckets)
    log_ratios[buckets] = np.log(
        (target_counts + prior_count) / (expected_counts + prior_count)
    )
    return log_ratios


def importance(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return a struct of ``n_ngrams`` and ``mean_log_ratio`` for the full text. The mean is 0 if it has no n-grams."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            buckets, text_indices = _hash_ngrams(texts, len(log_ratios))
            n_ngrams = np.bincount(text_indices, minlength=len(texts))
            means = np.bincount(
                text_indices, log_ratios[buckets], len(texts)
            ) / np.maximum(n_ngrams, 1)
            yield pa.StructArray.from_arrays(
                [n_ngrams, means], ["n_ngrams", "mean_log_ratio"]
            )

    return apply_arrow_udf(
        score_batches, "n_ngrams bigint, mean_log_ratio double", text
    )


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int | None = None,
    min_ratio: float = 0.5,
    passage_ngrams: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_ngrams``, ``mean_log_ratio``, ``log_weight``, ``gumbel_key``
    and ``kept`` for each row of ``docs``. ``kept`` is true for the top ``k`` Gumbel keys.

    Likelihoods are not comparable across text lengths, so each log weight is normalized to a length of
    ``passage_ngrams`` n-grams. By default, ``k`` is the number of target-like documents: those whose
    average n-gram is at least ``min_ratio`` times as likely in target text as in raw text. The sample
    size then matches the high-quality portion of the corpus, however large or small that is.
    """
    scored = docs.select(
        document_key().alias("key"), importance("text", log_ratios).alias("importance")
    )
    uniform = (
        shiftrightunsigned(xxhash64("doc_id", "text_hash", lit(seed)), 12) + 0.5
    ) / 2.0**52
    perturbed = materialize_to_scratch(
        scored.select("key.*", "importance.*")
        .withColumn("log_weight", col("mean_log_ratio") * passage_ngrams)
        .withColumn("gumbel_key", col("log_weight") - log(-log(uniform)))
    )
    if k is None:
        k = perturbed.filter(col("mean_log_ratio") >= math.log(min_ratio)).count()
    # Rank the keys with a range sort so that k can be as large as the corpus.
    ranked = rank_all(perturbed.select("gumbel_key"), [], [desc("gumbel_key")])
    threshold = ranked.filter(col("rank") <= k).agg(F.min("gumbel_key")).first()[0]
    return perturbed.withColumn(
        "kept", col("gumbel_key") >= (math.inf if threshold is None else threshold)
    )


def drop_rejected(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that ``resample`` kept, with all columns.

    A Bloom filter lets almost all of these rows bypass the shuffle.
    """
    rejected_keys = sample.filter("NOT kept").select(
        struct("doc_id", "text_hash").alias("key")
    )
    keyed_docs = pack_columns(docs).withColumn(
        "key", document_key("row.doc_id", "row.text")
    )
    candidates, accepted = BloomFilter.of_members(rejected_keys, xxhash64("key")).split(
        keyed_docs, xxhash64("key")
    )
    return anti_join(candidates, rejected_keys, ["key"]).union(accepted).select("row.*")


def _count_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, n_buckets), np.int64)
    for batch in batches:
        is_target = batch["is_target"].to_numpy(zero_copy_only=False)
        row_offset = 0
        for texts in iter_text_chunks([batch["text"]], _CHUNK_BYTES):
            buckets, text_indices = _hash_ngrams(texts, n_buckets)
            counts[0] += np.bincount(buckets, minlength=n_buckets)
            counts[1] += np.bincount(
                buckets[is_target[row_offset + text_indices]], minlength=n_buckets
            )
            row_offset += len(texts)
    nonempty_buckets = np.flatnonzero(counts[0])
    yield pa.record_batch(
        [nonempty_buckets, *counts[:, nonempty_buckets]], ["bucket", "raw", "target"]
    )


def _hash_ngrams(texts: list[bytes], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every unigram and bigram, and the index of the text it came from."""
    joined = b" ".join([*texts, b""])
    byte_kinds = np.frombuffer(joined.translate(_BYTE_KINDS), np.uint8)
    run_offsets = find_run_offsets(byte_kinds)
    starts = run_offsets[:-1]
    lengths = np.diff(run_offsets)
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    terms = powers[np.arange(len(joined)) - starts.repeat(lengths)] * np.frombuffer(
        joined, np.uint8
    )
    is_token = byte_kinds[starts] != _SPACE
    tokens = splitmix64_finalize(np.add.reduceat(terms, starts)[is_token])
    token_offsets = np.searchsorted(
        starts[is_token], sizes_to_offsets([len(text) + 1 for text in texts])
    )
    text_indices = np.arange(len(texts)).repeat(np.diff(token_offsets))

    is_same_text = text_indices[1:] == text_indices[:-1]
    tokens[1:][is_same_text & (tokens[1:] == tokens[:-1])] = _REPEAT_MARKER
    bigrams = splitmix64_finalize(tokens[:-1] * np.uint64(_HASH_BASE) + tokens[1:])[
        is_same_text
    ]
    buckets = (np.concatenate([tokens, bigrams]) >> np.uint64(32)) * np.uint64(
        n_buckets
    ) >> np.uint64(32)
    return buckets.view(np.int64), np.concatenate(
        [text_indices, text_indices[1:][is_same_text]]
    )
