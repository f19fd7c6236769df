import random
import re
from collections import defaultdict

import pytest

from setlake.llm import mixing, queries
from tests.helpers import assert_rows_equal, final_plan, settings
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_no_python_udfs,
    documents,
    random_text,
    with_clashing_columns,
)

CONSTANT_SCHEDULE = ((0, 1), (1, 1))


def count_words(text) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            w for n, w in weights.items() if n not in capped
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in names
            if name not in capped and scale * weights[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return {name: capped.get(name, scale * weights[name]) for name in names}
        capped |= newly_capped


def assert_targets_are_met(rows, get_sampled_size):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            get_sampled_size(row) in (0, row.size, 2 * row.size) for row in source_rows
        )
        assert (
            abs(sum(map(get_sampled_size, source_rows)) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir, sample_texts):
    mix = queries.source_mix(spark, sample_dir)
    rows = mix.collect()
    assert_rows_equal(
        mix.select("doc_id", "size"),
        [(doc_id, count_words(text)) for doc_id, text in sample_texts.items()],
    )
    assert_targets_are_met(rows, lambda row: row.taken)
    positions = [row.first_position for row in rows if row.taken]
    assert positions == sorted(positions)
    assert_no_python_udfs(mix)


def test_plan_handles_skew_unusual_source_names_and_repartitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["", "Z", "a", chr(0xFFFF), "😀", None]
    rows = [
        (doc_id, random_text(rng, rng.randint(0, 30)), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [(2000, None, "void"), (2001, "a\xa0b\x1cc\vd", "tiny")]
    plan = queries.build_curriculum_plan(documents(spark, rows)).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: count_words(text) for doc_id, text, _ in rows
    }
    assert_targets_are_met(plan, lambda row: row.size * len(row.positions))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(
            queries.build_curriculum_plan(documents(spark, rows, 7)).collect()
        ) == sorted(plan)


def test_cumulative_word_counts_match_schedule_integrals(spark):
    schedules = {
        "rising": (mixing.schedule((0, 0), (1, 2)), lambda t: t * t),
        "late": (
            mixing.schedule((0, 0), (0.5, 0), (0.5, 2), (1, 2)),
            lambda t: max(0, 2 * t - 1),
        ),
        "early": (
            mixing.schedule((0, 4), (0.5, 0), (1, 0)),
            lambda t: 1 - max(0, 1 - 2 * t) ** 2,
        ),
    }
    names = [*schedules, "unlisted"]
    docs = documents(
        spark, [(doc_id, "two words", names[doc_id % 4]) for doc_id in range(2000)]
    )
    schedule_rule = mixing.schedules_by_source(
        {name: weights for name, (weights, _) in schedules.items()}
    )
    plan = mixing.plan_mix(docs, schedule_rule, budget=0.9, max_epochs=3).collect()
    assert not any(row.positions for row in plan if row.source == "unlisted")
    for name, (_, integral) in schedules.items():
        positions = [
            position for row in plan if row.source == name for position in row.positions
        ]
        for t in (0.1, 0.25, 0.5, 0.8, 1):
            assert 2 * sum(position <= t for position in positions) == pytest.approx(
                1200 * integral(t), abs=1.01
            )


def test_apply_mix_plan_returns_training_order_and_preserves_columns(spark):
    rows = [(i, "a b c", "xy"[i % 2]) for i in range(20)]
    rows += [
        (0, "a b c", "x"),
        (0, "other text here", "y"),
        (None, "no id here", None),
        (30, None, "x"),
        (31, "", "x"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (32, "long " * 500_000, "z")])
    )
    plan = mixing.plan_mix(
        docs,
        mixing.round_robin_schedules(mixing.schedule(*CONSTANT_SCHEDULE)),
        budget=5,
        max_epochs=2,
    )
    ordered_df = mixing.apply_mix_plan(docs, plan)
    expected_order = sorted(
        (pos, row.doc_id is not None, row.doc_id)
        for row in plan.collect()
        for pos in row.positions
    )
    assert [row.doc_id for row in ordered_df.select("doc_id").collect()] == [
        doc_id for *_, doc_id in expected_order
    ]
    assert_rows_equal(
        ordered_df.filter("doc_id IS DISTINCT FROM 32").select(
            "doc_id", "text", "source"
        ),
        2 * rows[:-2],
    )
    assert_columns_preserved(ordered_df, docs)
    assert_no_python_udfs(ordered_df)


def test_mix_plan_join_shuffles_text_once(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    plan = queries.build_curriculum_plan(docs)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        physical_plan = final_plan(mixing.apply_mix_plan(docs, plan))
    assert len(re.findall(r"Exchange hashpartitioning\(.*\bkey#", physical_plan)) == 2


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    docs = documents(spark, texts)
    plan = queries.build_curriculum_plan(docs)
    assert [(row.size, row.target, row.positions) for row in plan.collect()] == [
        (0, 0.0, [])
    ] * len(texts)
    assert mixing.apply_mix_plan(docs, plan).isEmpty()


@pytest.mark.parametrize(
    "knots",
    [
        (),
        ((0, 1),),
        ((0, 1), (0.5, 1)),
        ((0, -1), (1, 1)),
        ((0, 1), (0.6, 1), (0.4, 1), (1, 1)),
    ],
)
def test_rejects_malformed_schedules(spark, knots):
    with pytest.raises(ValueError):
        mixing.schedule(*knots)
