"""Test model accuracy on holdout data and invariants that must hold for any input."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from setlake.models import queries, recommendations, segments
from setlake.sources.archive import Archive
from setlake.star.current import current_sets, current_themes
from tests.helpers import make_df
from tests.messy_archive import generate_messy_tables, write_archive

PRICE_HOLDOUT_START = date(2024, 12, 1)


@pytest.fixture(params=["sample", "messy"])
def archive(request, spark, data_root, messy_dir):
    return Archive(
        spark, str(data_root / "sf0.01") if request.param == "sample" else messy_dir
    )


def catalog(archive):
    return {row.set_num: row for row in current_sets(archive).collect()}


def load_collections(archive):
    sets_by_owner = defaultdict(set)
    for owner, set_num in (
        archive.table("owned_facts").select("profile_id", "set_num").dropna().collect()
    ):
        sets_by_owner[owner].add(set_num)
    return sets_by_owner


def test_price_estimates(spark, archive):
    sets, metrics = catalog(archive), {}
    estimates = {
        row.set_num: row
        for row in queries.price_estimates(
            spark, archive.folder, metrics.update
        ).collect()
    }
    purchases = (
        archive.table("owned_facts")
        .filter("price > 0 AND owned_date IS NOT NULL")
        .collect()
    )
    training = [
        row
        for row in purchases
        if row.set_num in sets and row.owned_date < PRICE_HOLDOUT_START
    ]
    held_out = [
        row
        for row in purchases
        if row.set_num in sets and row.owned_date >= PRICE_HOLDOUT_START
    ]

    n_training = Counter(row.set_num for row in training)
    assert {set_num: row.n_training for set_num, row in estimates.items()} == {
        set_num: n_training[set_num] for set_num in sets
    }
    assert all(0 < row.estimated_price < math.inf for row in estimates.values())
    assert metrics["n_held_out"] == len(held_out)
    if len(held_out) >= 200:
        median_price = median(float(row.price) for row in training)
        error = median(
            abs(float(row.price) - estimates[row.set_num].estimated_price)
            for row in held_out
        )
        baseline_error = median(
            abs(float(row.price) - median_price) for row in held_out
        )
        assert error <= 0.4 * baseline_error
        assert [metrics["model_error"], metrics["baseline_error"]] == pytest.approx(
            [error, baseline_error], rel=0.02
        )


@pytest.mark.parametrize("training_price", [None, Decimal("12.50")])
def test_held_out_prices_do_not_leak_into_training(spark, tmp_path, training_price):
    tables = generate_messy_tables(seed=1)
    set_nums = {row[2] for row in tables["set_drops"]}
    examples = [
        (date(2024, 11, 30), training_price),
        (PRICE_HOLDOUT_START, Decimal("900.00")),
    ]
    tables["owned_facts"] = [
        (set_num, 1, *example) for set_num in set_nums for example in examples
    ]
    estimates = queries.price_estimates(
        spark, write_archive(tmp_path, tables)
    ).collect()
    expected = training_price and pytest.approx(float(training_price))
    assert estimates and all(row.estimated_price == expected for row in estimates)


def test_theme_suggestions(spark, archive):
    sets, metrics = catalog(archive), {}
    known_themes = {row.theme_id for row in current_themes(archive).collect()}
    roles = {
        set_num: (
            "unlabeled"
            if row.theme_id not in known_themes
            else "held_out" if (row.year or 0) >= 2023 else None
        )
        for set_num, row in sets.items()
    }
    training_themes = Counter(
        row.theme_id for set_num, row in sets.items() if not roles[set_num]
    )
    suggestions = queries.theme_suggestions(
        spark, archive.folder, metrics.update
    ).collect()

    assert sorted(row[:2] for row in suggestions) == sorted(
        item for item in roles.items() if item[1]
    )
    assert {row.suggested_theme_id for row in suggestions} <= training_themes.keys()
    held_out = [
        (sets[row.set_num].theme_id, row.suggested_theme_id)
        for row in suggestions
        if row.role == "held_out"
    ]
    n_correct = sum(actual == predicted for actual, predicted in held_out)
    assert metrics["model_accuracy"] == pytest.approx(n_correct / len(held_out))
    if len(held_out) >= 200:
        assert n_correct >= 3 * sum(
            actual == training_themes.most_common(1)[0][0] for actual, _ in held_out
        )


def test_recommendations_are_top_scoring_candidates(spark, archive):
    sets_by_owner = load_collections(archive)
    metrics = {}
    owners_by_set = defaultdict(set)
    for owner, set_nums in sets_by_owner.items():
        for set_num in set_nums:
            owners_by_set[set_num].add(owner)
    popularity = {
        set_num: len(owners) / len(sets_by_owner)
        for set_num, owners in owners_by_set.items()
    }
    prior = recommendations.PRIOR_OWNERS
    peer_groups = defaultdict(set)
    ratios = {
        set_num: len(owners) ** 2 / len(sets_by_owner)
        for set_num, owners in owners_by_set.items()
    }
    for owner, set_nums in sets_by_owner.items():
        antecedents = (
            set_num
            for set_num in set_nums
            if len(owners_by_set[set_num]) > recommendations.MIN_SHARED_OWNERS
        )
        for antecedent in sorted(
            antecedents, key=lambda n: (max(ratios[n], 1 / ratios[n]), n)
        )[: recommendations.GROUPS_PER_OWNER]:
            peer_groups[antecedent].add(owner)
    rules = {
        antecedent: {
            set_num: (n_shared + prior * popularity[set_num]) / (len(owners) + prior)
            for set_num, n_shared in Counter(
                set_num for owner in owners for set_num in sets_by_owner[owner]
            ).items()
            if n_shared >= recommendations.MIN_SHARED_OWNERS
        }
        for antecedent, owners in peer_groups.items()
    }

    recommended = defaultdict(list)
    for row in (
        queries.set_recommendations(spark, archive.folder, metrics.update)
        .orderBy("rank")
        .collect()
    ):
        recommended[row.profile_id].append(row)
    for owner, set_nums in sets_by_owner.items():
        scores = {
            set_num: score
            for set_num, score in popularity.items()
            if set_num not in set_nums
        }
        for antecedent in (
            set_num for set_num in set_nums if owner in peer_groups.get(set_num, ())
        ):
            scores |= {
                set_num: max(score, scores[set_num])
                for set_num, score in rules[antecedent].items()
                if set_num in scores
            }
        top_scores, rows = (
            sorted(scores.values(), reverse=True)[:10],
            recommended[owner],
        )
        assert [row.rank for row in rows] == list(
            range(1, len({row.set_num for row in rows}) + 1)
        )
        assert [row.score for row in rows] == pytest.approx(top_scores)
        assert [scores[row.set_num] for row in rows] == pytest.approx(top_scores)
    if metrics["n_tested"] >= 100:
        assert metrics["model_hits"] >= 0.9 * metrics["baseline_hits"] > 0
        by_popularity = sorted(
            popularity, key=lambda set_num: (-popularity[set_num], set_num)
        )
        is_personalized = [
            {row.set_num for row in recommended[owner]}
            != set([n for n in by_popularity if n not in set_nums][:10])
            for owner, set_nums in sets_by_owner.items()
        ]
        assert np.mean(is_personalized) >= 0.5


def test_large_shared_collections_do_not_generate_all_set_pairs(spark):
    ownership_df = spark.range(60_000).selectExpr(
        "id % 3 AS profile_id", "string(id DIV 3) AS set_num"
    )
    assert (
        recommendations.Recommender(ownership_df).rules.count()
        == (recommendations.GROUPS_PER_OWNER + 1) * 20_000
    )


def test_collector_segments(spark, archive):
    valid_sets = {
        n: row
        for n, row in catalog(archive).items()
        if row.num_parts is not None and row.num_parts >= 0
    }
    valid_sets = {n: row for n, row in valid_sets.items() if (row.year or 0) > 0}
    expected = {}
    for owner, set_nums in load_collections(archive).items():
        if sets := [valid_sets[set_num] for set_num in set_nums & valid_sets.keys()]:
            means = np.mean([(row.num_parts, row.year) for row in sets], axis=0)
            expected[owner] = pytest.approx([len(sets), *means])
    rows = queries.collector_segments(spark, archive.folder).collect()
    assert {row.profile_id: list(row[1:4]) for row in rows} == expected
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))

    points = np.array(
        [
            (math.log1p(row.n_sets), math.log1p(row.mean_pieces), row.mean_year)
            for row in rows
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.97
    assert distances[labels, range(len(rows))].sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize("sizes, n_segments", [([3], 1), ([3] * 40, 1), ([3, 3, 8], 2)])
def test_owners_with_identical_features_share_a_segment(spark, sizes, n_segments):
    df = make_df(
        spark,
        "n_sets bigint, mean_pieces double, mean_year double",
        [(n, 0.1, 2001.1) for n in sizes],
    )
    assert (
        segments.segment_collectors(df, 5).select("segment").distinct().count()
        == n_segments
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.price_estimates,
        queries.theme_suggestions,
        queries.set_recommendations,
        queries.collector_segments,
    ],
)
def test_empty_archive_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
