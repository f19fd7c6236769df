import random
from itertools import combinations

import pytest

from setlake.llm import minhash, queries
from setlake.llm.batches import decode_code_points
from setlake.llm.frames import document_key
from setlake.llm.line_dedup import LineMatchConfig, _build_sharded_entries, dedup_lines
from tests.helpers import assert_rows_equal, make_df, settings
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
    reference_components,
    with_clashing_columns,
)


def shingles(line: str) -> set:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def reference_line_dedup(texts: dict) -> list:
    lines = {
        (doc_id, n): line
        for doc_id, text in texts.items()
        for n, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        line_id: shingles(line.strip(" \t\r"))
        for line_id, line in lines.items()
        if line.strip(" \t\r")
    }
    candidates = (
        p
        for p in combinations(shingle_sets, 2)
        if 0.8 <= len(shingle_sets[p[0]]) / len(shingle_sets[p[1]]) <= 1.25
    )
    components = reference_components(
        shingle_sets,
        (pair for pair in candidates if jaccard(*map(shingle_sets.get, pair)) >= 0.8),
    )
    results = []
    for doc_id, text in texts.items():
        n_lines = text.count("\n") + 1
        retained_lines = [
            lines[doc_id, n]
            for n in range(n_lines)
            if components.get((doc_id, n), (doc_id, n)) == (doc_id, n)
        ]
        results.append(
            (doc_id, "\n".join(retained_lines), n_lines, n_lines - len(retained_lines))
        )
    return results


@pytest.mark.parametrize("length", [16, 52, 457])
def test_lsh_recall_at_threshold_for_short_and_long_lines(length):
    rng = random.Random(length)
    config = LineMatchConfig()
    base_lines = [
        "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé語", k=length + (length - 7) // 9)
        )
        for _ in range(2000)
    ]
    sides = [
        [line[:length] for line in base_lines],
        [line[-length:] for line in base_lines],
    ]
    assert jaccard(shingles(sides[0][0]), shingles(sides[1][0])) == 0.8
    left_sigs, right_sigs = (
        minhash.compute_signatures(*decode_code_points(map(str.encode, side)), 8, 80)
        for side in sides
    )
    assert (left_sigs == right_sigs).mean() == pytest.approx(0.8, abs=0.01)
    is_candidate = (
        minhash.compute_band_keys(left_sigs, config.n_bands)
        == minhash.compute_band_keys(right_sigs, config.n_bands)
    ).any(axis=1)
    assert is_candidate.mean() >= 0.99


@pytest.mark.parametrize("block_chars", [1 << 18, 4096])
def test_groups_chains_and_near_misses_match_brute_force(spark, block_chars):
    rng = random.Random(0)
    footer = random_text(rng, 50)
    chain = [random_text(rng, 60)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lines = [
        *chain,
        *(
            apply_random_edits(rng, footer, rng.choice([0, 1, 1, 2, 4, 6]))
            for _ in range(250)
        ),
        *["ok", "", " "] * 20,
    ]
    lines += [random_text(rng, rng.randint(1, 40)) for _ in range(150)]
    rng.shuffle(lines)
    texts = {doc_id: "\n".join(lines[doc_id::60]) for doc_id in range(60)}
    result = dedup_lines(
        documents(spark, list(texts.items())), LineMatchConfig(block_chars=block_chars)
    ).drop("source")
    assert_rows_equal(result, reference_line_dedup(texts))


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_line = random_text(rng, 100_000)
    many_lines = "\n".join(f"{n:x}" for n in range(16, 50_000))
    rows = [
        (1, "x\n\n x \r\ny"),
        (1, "x\n\n x \r\ny"),
        (2, None),
        (3, ""),
        (4, "y\nz\n"),
        (None, "z"),
        (5, "x"),
    ]
    rows += [
        (6, long_line),
        (7, apply_random_edits(rng, long_line, 20)),
        (8, many_lines),
    ]
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'stale' AS n_removed"
    )
    result = dedup_lines(docs)
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_removed"),
        [(1, "x\n\ny", 4, 1)] * 2
        + [
            (2, None, 0, 0),
            (3, "", 1, 0),
            (4, "", 3, 2),
            (None, "z", 1, 0),
            (5, "", 1, 1),
        ]
        + [(6, long_line, 1, 0), (7, "", 1, 1), (8, many_lines, 49_984, 0)],
    )
    assert_columns_preserved(result, docs)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_matches_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows_equal(
        queries.deduplicated_lines(spark, data_dir), reference_line_dedup(texts)
    )


def test_shard_assignment_is_independent_of_row_order(spark):
    rng = random.Random(0)
    originals = [random_text(rng, 40) for _ in range(10)]
    rows = [
        (doc_id, apply_random_edits(rng, rng.choice(originals), 1))
        for doc_id in range(100)
    ]

    def collect_sharded_entries(input_rows: list) -> list:
        docs = (
            make_df(spark, "doc_id bigint, text string", input_rows)
            .coalesce(1)
            .withColumn("key", document_key())
        )
        return sorted(
            _build_sharded_entries(docs, LineMatchConfig(), n_shards=64).collect()
        )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert (
            collect_sharded_entries(rows)
            == collect_sharded_entries(rng.sample(rows, len(rows)))
            != []
        )
