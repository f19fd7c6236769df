"""Detect near-duplicate documents with SimHash, using a Gray-order index for exact Hamming distance search.

Text is split into words on ASCII whitespace, and only A-Z are lowercased. Text shorter than the shingle
size forms a single shingle. Null text or text with no words has fingerprint zero and is matched like
any other. Identical rows count as duplicates of each other, and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, when, xxhash64

from setlake.llm.batches import iter_text_chunks
from setlake.llm.bloom import BloomFilter
from setlake.llm.components import connected_components
from setlake.llm.frames import (
    apply_arrow_udf,
    document_key,
    pack_columns,
    materialize_to_scratch,
)
from setlake.llm.gray_index import PAGE_SIZE, find_hamming_edges
from setlake.operators.joins import skew_join
from setlake.operators.ranking import top_k

_SHINGLE_SEED = 42
_CHUNK_BYTES = 4 << 20


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash. A bit is set if it is set in the XXH64 hash of more than half of the shingles."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, _CHUNK_BYTES):
            yield pa.array(
                np.concatenate([_simhash(text, shingle_words) for text in texts])
            )

    return apply_arrow_udf(compute_fingerprints, "bigint", text)


def _simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the connected component; it is null only if all ids in the component are null.
    """
    doc_components = _assign_components(docs, shingle_words, max_distance, page_size)
    return doc_components.select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicate_docs(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Keep exactly one row per component, with all columns, choosing the smallest id (nulls last).

    Documents with no near duplicate bypass the shuffle, except for Bloom filter false positives.
    """
    duplicates = _assign_components(
        docs, shingle_words, max_distance, page_size
    ).filter(col("component_size") > 1)
    duplicates = materialize_to_scratch(
        duplicates.select("key", "component").distinct()
    )
    keyed_docs = pack_columns(docs).withColumn(
        "key", document_key("row.doc_id", "row.text")
    )
    candidates, unique_docs = BloomFilter.of_members(duplicates, xxhash64("key")).split(
        keyed_docs, xxhash64("key")
    )
    # Bloom filter false positives have no component, so group each one by its own key.
    candidates = skew_join(candidates, duplicates, ["key"], "left").withColumn(
        "alone", when(col("component").isNull(), col("key"))
    )
    representatives = top_k(
        candidates,
        ["component", "alone"],
        [asc_nulls_last("key.doc_id"), "key.text_hash"],
        1,
    )
    return (
        representatives.select("row").union(unique_docs.select("row")).select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    doc_fingerprints = materialize_to_scratch(
        docs.select(
            document_key().alias("key"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize_to_scratch(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id"), count("*").alias("n_docs")
        )
    )
    labels = connected_components(
        find_hamming_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, page_size
        )
    )
    labelled = distinct_fingerprints.join(
        labels, col("fingerprint") == col("node"), "left"
    ).withColumn("component", coalesce("component", "fingerprint"))
    component_stats = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("n_docs").alias("component_size")
    )
    fingerprint_components = skew_join(
        labelled.select("fingerprint", "component"), component_stats, ["component"]
    )
    return skew_join(doc_fingerprints, fingerprint_components, ["fingerprint"])
