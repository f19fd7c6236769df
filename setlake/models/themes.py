"""Theme classification from set names.

The model is a decision list (Yarowsky, ACL 1994): each word maps to the theme that uses it most,
and the most reliable word in a name determines the prediction. The model is a table with one row
per word, so neither the vocabulary nor the themes have to fit in the memory of one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from setlake.operators.joins import skew_join

TRAINING = "training"
HELD_OUT = "held_out"
UNLABELED = "unlabeled"


def assign_split_roles(
    sets: DataFrame, themes: DataFrame, held_out_from: int
) -> DataFrame:
    """Assign each set a ``role``: unlabeled if its theme is unknown, otherwise held out or training by year."""
    known_themes = themes.select("theme_id", lit(True).alias("is_known"))
    role = (
        when(col("is_known").isNull(), UNLABELED)
        .when(col("year") >= held_out_from, HELD_OUT)
        .otherwise(TRAINING)
    )
    return skew_join(sets, known_themes, ["theme_id"], "left").select(
        "set_num", "name", "theme_id", role.alias("role")
    )


def predict_themes(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``suggested_theme_id`` to ``inference_df``. Names with no known word get the most frequent theme."""
    word_counts = (
        _explode_name_words(train_df, "theme_id")
        .groupBy("word", "theme_id")
        .agg(count("*").alias("n"))
    )
    rules = word_counts.groupBy("word").agg(
        min_by("theme_id", struct(-col("n"), "theme_id")).alias("suggested_theme_id"),
        # Smooth with one extra miss so that a word seen once cannot outrank a word that is nearly always right.
        (F.max("n") / (F.sum("n") + 1)).alias("reliability"),
    )
    most_reliable_theme = min_by(
        "suggested_theme_id", struct(-col("reliability"), "word")
    )
    predictions = (
        skew_join(_explode_name_words(inference_df, "set_num"), rules, ["word"])
        .groupBy("set_num")
        .agg(most_reliable_theme.alias("suggested_theme_id"))
    )
    return inference_df.join(predictions, "set_num", "left").withColumn(
        "suggested_theme_id",
        coalesce("suggested_theme_id", _most_frequent_theme(train_df).scalar()),
    )


def evaluate_theme_predictions(
    predictions: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return the accuracy on held-out sets for the model and for a most-frequent-theme baseline."""
    test_df = predictions.filter(col("role") == HELD_OUT)
    return test_df.withColumn("commonest", _most_frequent_theme(train_df).scalar()).agg(
        count("*").alias("n_held_out"),
        avg((col("theme_id") == col("suggested_theme_id")).cast("int")).alias(
            "model_accuracy"
        ),
        avg((col("theme_id") == col("commonest")).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _explode_name_words(sets: DataFrame, key_col: str) -> DataFrame:
    words = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sets.select(key_col, explode(array_distinct(words)).alias("word"))


def _most_frequent_theme(train_df: DataFrame) -> DataFrame:
    theme_counts = train_df.groupBy("theme_id").agg(count("*").alias("n"))
    return theme_counts.select(min_by("theme_id", struct(-col("n"), "theme_id")))
