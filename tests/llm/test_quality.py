import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from setlake.llm import quality, queries
from tests.helpers import make_df
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def ids(spark, doc_ids):
    return make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


def test_held_out_accuracy(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") > 0
    log_ratios = quality.fit_log_ratios(
        docs, labels.filter(~is_held_out).filter("quality = 1")
    )
    scored_rows = (
        quality.resample(docs, log_ratios)
        .join(labels.filter(is_held_out), "doc_id")
        .collect()
    )
    keep_rates = {
        label: np.mean([row.kept for row in scored_rows if row.quality == label])
        for label in (0, 1)
    }
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


def test_quality_sample_scores_every_document(spark, sample_dir, sample_texts):
    rows = queries.quality_sample(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert min(row.gumbel_key for row in rows if row.kept) > max(
        row.gumbel_key for row in rows if not row.kept
    )


def test_weights_equal_log_likelihood_ratio(spark):
    docs = documents(spark, ["a b", "a c", "a c"])
    log_ratios = quality.fit_log_ratios(
        docs, ids(spark, [0, 0, None, 99]), prior_count=1.0
    )
    sample = quality.resample(docs, log_ratios, passage_ngrams=3)
    weights = {row.doc_id: (row.n_ngrams, row.log_weight) for row in sample.collect()}
    assert weights[0] == (3, pytest.approx(2 * math.log(2 / (1 / 3 + 1))))
    assert weights[1] == (3, pytest.approx(2 * math.log(1 / (2 / 3 + 1))))


def test_top_k_sampling_is_deterministic_and_proportional_to_weights(spark):
    docs = documents(spark, ["heavy" if doc_id % 2 else "" for doc_id in range(40_000)])
    log_ratios = np.full(16, math.log(3))
    samples = (
        quality.resample(df, log_ratios, k=1000, passage_ngrams=1)
        for df in (docs, docs.repartition(5))
    )
    sampled_ids = [
        {row.doc_id for row in sample.filter("kept").collect()} for sample in samples
    ]
    assert sampled_ids[0] == sampled_ids[1] and len(sampled_ids[0]) == 1000
    assert np.mean([doc_id % 2 for doc_id in sampled_ids[0]]) == pytest.approx(
        0.75, abs=0.04
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    clean_rows = [(doc_id, random_text(rng, 200)) for doc_id in range(60)]
    clean_rows += [
        clean_rows[0],
        (None, random_text(rng, 50)),
        (60, None),
        (61, ""),
        (62, " ".join([clean_rows[1][1]] * 20)),
    ]
    # Synthetic low-quality text: repeated words and runs of symbols.
    low_quality_rows = [
        (70, "ka " * 500),
        (70, "ka " * 500),
        (None, "lo### mi*** " * 300),
        (1, "KA!! LO!! " * 200),
    ]
    docs = with_clashing_columns(documents(spark, clean_rows + low_quality_rows))
    filtered_df = quality.drop_rejected(
        docs,
        quality.resample(docs, quality.fit_log_ratios(docs, ids(spark, range(2, 40)))),
    )
    assert sorted(
        map(tuple, filtered_df.select("doc_id", "text").collect()), key=str
    ) == sorted(clean_rows, key=str)
    assert_columns_preserved(filtered_df, docs)


@pytest.mark.parametrize("texts", [[], [None], ["a", "b", "c d " * 1_000_000]])
def test_keeps_all_documents_when_target_set_is_empty(spark, texts):
    docs = documents(spark, texts)
    sample = quality.resample(docs, quality.fit_log_ratios(docs, ids(spark, [])))
    assert quality.drop_rejected(docs, sample).count() == len(texts)
