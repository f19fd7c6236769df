import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from setlake.llm import mixing, queries
from setlake.llm.frames import materialize_to_scratch
from tests.helpers import final_plan, make_df
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_simhash import reference_groups, reference_simhash


def stage_results(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize_to_scratch(stage(spark, docs, data_dir)))
    return results


def ids_in(result) -> Counter:
    return Counter(row.doc_id for row in result.select("doc_id").collect())


@pytest.fixture
def labelled_folder(spark, tmp_path) -> str:
    labels = [(doc_id, 1) for doc_id in range(20)] + [(None, 1), (3, None), (4, 1)]
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_produces_expected_output_on_sample_data(
    spark, sample_dir, sample_texts
):
    docs = queries.read_table(spark, sample_dir, "documents")
    results = stage_results(spark, docs, sample_dir)
    assert all(
        result.dtypes == docs.dtypes and result.exceptAll(docs.union(docs)).isEmpty()
        for result in results[:-1]
    )
    filtered, exact_deduped, near_deduped, mixed, encoded = map(ids_in, results)

    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)
    assert exact_deduped == Counter(
        {sample_texts[doc_id]: doc_id for doc_id in sorted(filtered)}.values()
    )
    assert near_deduped == Counter(
        set(
            reference_groups(
                {n: reference_simhash(sample_texts[n]) for n in exact_deduped}
            ).values()
        )
    )
    assert len(sample_texts) > len(filtered) > len(exact_deduped)
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    n_words = {doc_id: len(sample_texts[doc_id].split()) for doc_id in near_deduped}
    assert sum(n_words[n] for n in mixed.elements()) == pytest.approx(
        1.5 * sum(n_words.values()), rel=0.02
    )
    assert encoded == mixed == ids_in(corpus_pipeline.run(spark, sample_dir))


@pytest.mark.parametrize("place", range(len(corpus_pipeline.STAGES)))
def test_each_stage_handles_edge_case_rows(spark, labelled_folder, place):
    rng = random.Random(0)
    rows = [(doc_id, random_text(rng, 100), "ab"[doc_id % 2]) for doc_id in range(20)]
    rows += [
        rows[0],
        (None, random_text(rng, 30), "a"),
        (30, None, None),
        (31, "", "a"),
        (32, random_text(rng, 100_000), None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = materialize_to_scratch(
        corpus_pipeline.STAGES[place][1](spark, docs, labelled_folder)
    )
    assert result.count() == (25, 23, 23, 45, 25)[place]
    if place < len(corpus_pipeline.STAGES) - 1:
        assert_columns_preserved(result, docs)


def test_low_quality_and_duplicate_docs_are_dropped_at_expected_stages(
    spark, labelled_folder
):
    rng = random.Random(0)
    clean = [random_text(rng, 300) for _ in range(20)]
    low_quality = "ka!! " * 300
    duplicate = clean[1]
    near_duplicate = clean[2].replace(" ", "\n", 3)
    results = stage_results(
        spark,
        documents(spark, [*clean, low_quality, duplicate, near_duplicate]),
        labelled_folder,
    )
    dropped_ids = [
        set(range(23)) - {row.doc_id for row in result.collect()} for result in results
    ]
    assert dropped_ids == [{20}, {20, 1}, *[{20, 1, 22}] * 3]


def test_tokenize_preserves_curriculum_order(spark, labelled_folder):
    rng = random.Random(0)
    docs = documents(
        spark, [(i, random_text(rng, 20 + i), "abc"[i % 3]) for i in range(90)]
    )
    plan = queries.build_curriculum_plan(docs).collect()
    expected_order = sorted(
        (position, row.doc_id) for row in plan for position in row.positions
    )
    mixed_df = materialize_to_scratch(
        corpus_pipeline.mix_sources(spark, docs, labelled_folder)
    )
    encoded = (
        corpus_pipeline.tokenize(spark, mixed_df, labelled_folder)
        .select("training_row", "doc_id")
        .collect()
    )
    assert sorted(map(tuple, encoded)) == list(
        enumerate(doc_id for _, doc_id in expected_order)
    )


def test_write_order_is_recovered_when_scan_reads_largest_file_first(spark):
    rng = random.Random(0)
    docs = with_clashing_columns(
        documents(spark, [random_text(rng, 20 * i) for i in range(60)])
    )
    materialized_df = materialize_to_scratch(
        docs.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    )
    assert [row.doc_id for row in materialized_df.collect()] != list(range(60))
    indexed_df = mixing.with_write_order_index(materialized_df)
    assert sorted((row.training_row, row.doc_id) for row in indexed_df.collect()) == [
        (n, n) for n in range(60)
    ]
    assert "Exchange hashpartitioning" not in final_plan(indexed_df)
    assert_columns_preserved(indexed_df, docs)


def test_write_order_is_recovered_when_file_numbers_exceed_zero_padding(
    spark, tmp_path
):
    # Simulate the part-file names from a write with very many tasks or very many files per task.
    part_numbers = [(7, 999), (7, 1000), (8, 0), (99_999, 0), (100_000, 0)]
    for doc_id, (task_id, file_index) in enumerate(part_numbers):
        name = f"part-{task_id:05}-0c123456-c999-4abc-8def-c01234567890-c{file_index:03}.snappy.parquet"
        pq.write_table(pa.table({"doc_id": [doc_id]}), tmp_path / name)
    indexed_df = mixing.with_write_order_index(spark.read.parquet(str(tmp_path)))
    assert sorted(map(tuple, indexed_df.collect())) == [
        (n, n) for n in range(len(part_numbers))
    ]


def test_handles_empty_input(spark, labelled_folder):
    assert all(
        result.isEmpty()
        for result in stage_results(spark, documents(spark, []), labelled_folder)
    )
