import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from setlake.llm import queries
from setlake.llm.gray_index import gray_rank, find_hamming_edges
from setlake.llm.simhash_dedup import (
    drop_near_duplicate_docs,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    reference_components,
    with_clashing_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict) -> dict:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return reference_components(fingerprints, edges)


def test_gray_rank_inverts_the_gray_code(spark):
    ranks = [0, 1, 2, 3, 2**63 - 1, 2**63, 2**64 - 1, 0x0123456789ABCDEF]
    codes_df = make_df(
        spark, "bits bigint", [(to_signed_int64(rank ^ rank >> 1),) for rank in ranks]
    )
    assert_rows_equal(
        codes_df.select(gray_rank(col("bits"))), [(rank - 2**63,) for rank in ranks]
    )


@pytest.mark.parametrize(
    "page_size, max_distance", [(16, 2), (128, 5), (16_384, 2), (64, 0)]
)
def test_hamming_edge_components_match_brute_force(spark, page_size, max_distance):
    rng = random.Random(page_size)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    for base in [*values, *[values[-1]] * 400]:
        values.append(
            base
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(1, max_distance + 2))
            )
        )
    expected_edges = [
        (a, b)
        for a, b in combinations(set(values), 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = make_df(
        spark, "bits bigint", [(to_signed_int64(value),) for value in set(values)]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(
            fingerprints_df, max_distance, page_size
        ).collect()
    ]
    assert reference_components(values, edges) == reference_components(
        values, expected_edges
    )


def test_edge_case_texts_and_near_duplicates_match_reference(spark):
    rng = random.Random(0)
    original = random_text(rng, 600)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "a\vB",
        "a\xa0b",
        "a\x1cb",
        "x y z x y z",
        "p q r s",
    ]
    texts += [
        random_text(rng, 50_000),
        *(apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(40)),
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in enumerate(texts)
    }
    groups = reference_groups(fingerprints)
    result = find_near_duplicate_groups(documents(spark, texts), page_size=8).drop(
        "component_size"
    )
    assert_rows_equal(
        result,
        [
            (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
            for doc_id in fingerprints
        ],
    )
    assert len(set(groups.values())) < len(set(fingerprints.values()))


def test_keeps_exactly_one_row_per_group(spark):
    rows = [(2, "a b c"), (2, "a b c"), (3, "A  b c"), (None, "a b c")]
    rows += [(None, "alone"), (5, None), (4, ""), (2, "other")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicate_docs(docs)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(2, "a b c"), (None, "alone"), (4, ""), (2, "other")],
    )
    assert_columns_preserved(deduped_df, docs)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert (
        find_near_duplicate_groups(docs).isEmpty()
        and drop_near_duplicate_docs(docs).isEmpty()
    )


def test_matches_reference_on_sample_data(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = reference_groups(fingerprints)
    result = queries.simhash_near_copies(spark, sample_dir).drop("component_size")
    assert_rows_equal(
        result,
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
            for doc_id in fingerprints
        ],
    )
