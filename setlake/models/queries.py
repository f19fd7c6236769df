"""Queries that train models on an archive directory and pass any holdout metrics to ``report``."""

from __future__ import annotations

import sys
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from setlake.models import prices, segments, themes
from setlake.models.recommendations import Recommender
from setlake.operators.materialize import materialize
from setlake.sources.archive import Archive
from setlake.star.current import current_sets, current_themes
from setlake.star.pages import extract_owned_pairs

ReportCallback = Callable[[dict[str, object]], None]


def print_figures(figures: dict[str, object]) -> None:
    print(
        ", ".join(f"{name}={value}" for name, value in figures.items()), file=sys.stderr
    )


def price_estimates(
    spark: SparkSession,
    data_dir: str,
    report: ReportCallback = print_figures,
    held_out_from: date = date(2024, 12, 1),
) -> DataFrame:
    """Estimate a price for every catalog set, training on earlier purchases and evaluating on later ones.

    Facts from daily loads have only a placeholder price; these estimates can be used to value them.
    """
    archive = Archive(spark, data_dir)
    examples = prices.select_price_examples(archive.table("owned_facts"))
    is_training = col("owned_date") < held_out_from
    train_df = examples.filter(is_training)
    test_df = examples.filter(~is_training)
    estimates = materialize(prices.estimate_prices(train_df, current_sets(archive)))
    report(
        prices.evaluate_price_estimates(estimates, train_df, test_df).first().asDict()
    )
    return estimates


def theme_suggestions(
    spark: SparkSession,
    data_dir: str,
    report: ReportCallback = print_figures,
    held_out_from: int = 2023,
) -> DataFrame:
    """Predict a theme for every set without a known one, and for the held-out sets from the latest years.

    Sets without a theme are missing from every report by theme. Predictions use only the words in a
    set's name.
    """
    archive = Archive(spark, data_dir)
    sets = materialize(
        themes.assign_split_roles(
            current_sets(archive), current_themes(archive), held_out_from
        )
    )
    is_training = col("role") == themes.TRAINING
    predictions = materialize(
        themes.predict_themes(sets.filter(is_training), sets.filter(~is_training))
    )
    report(
        themes.evaluate_theme_predictions(predictions, sets.filter(is_training))
        .first()
        .asDict()
    )
    return predictions.select("set_num", "role", "suggested_theme_id")


def set_recommendations(
    spark: SparkSession,
    data_dir: str,
    report: ReportCallback = print_figures,
    count: int = 10,
) -> DataFrame:
    """Recommend sets to each owner, training on the facts and evaluating on the sets that owners listed later.

    Sets that the owner already has are excluded. ``score`` estimates the probability that an owner of
    similar sets has the recommended one.
    """
    archive = Archive(spark, data_dir)
    recommender = Recommender(archive.table("owned_facts"))
    recommendations = materialize(recommender.recommend(count))
    test_pairs = extract_owned_pairs(archive.table("owned_pages")).withColumnRenamed(
        "user_id", "profile_id"
    )
    report(recommender.hits(recommendations, test_pairs, count).first().asDict())
    return recommendations


def collector_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5
) -> DataFrame:
    """Cluster owners into segments with similar collections.

    The features are the number of sets owned and their mean size and release year. Segment numbers are
    unordered labels.
    """
    archive = Archive(spark, data_dir)
    profiles = segments.build_collector_profiles(
        archive.table("owned_facts"), current_sets(archive)
    )
    return segments.segment_collectors(profiles, n_segments)
