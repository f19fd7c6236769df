"""Set price estimation from the prices that owners paid.

Log price is modeled as a trend in the set's size and age, plus a theme effect and a per-set
effect. Medians make the effects robust to mistyped prices, and effects with few observations
are shrunk toward zero, so a set with no purchases still gets a reasonable estimate.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from setlake.functions.values import positive_or_null
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize

RIDGE_PENALTY = 0.001
PLAUSIBLE_YEARS = (1900, 2100)

# Sample size at which an effect is shrunk by half: priced sets for a theme, observed prices for a set.
THEME_PRIOR_WEIGHT = 1
SET_PRIOR_WEIGHT = 20


def select_price_examples(facts: DataFrame) -> DataFrame:
    """Return the facts with a positive price and a non-null ``owned_date``."""
    return facts.filter("price > 0 AND owned_date IS NOT NULL")


def estimate_prices(train_df: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each set's training count and ``estimated_price``, which is null only if no set has training data."""
    price_stats = train_df.groupBy("set_num").agg(
        count("*").alias("n_training"), _median(log("price")).alias("log_price")
    )
    features_df = sets.select(
        "set_num", "theme_id", array(*_build_features()).alias("features")
    )
    features_df = materialize(
        features_df.join(price_stats, "set_num", "left").fillna({"n_training": 0})
    )

    fitted = features_df.withColumn(
        "trend", _fit_trend(features_df.filter("n_training > 0"))
    )
    residual = col("log_price") - col("trend")
    theme_effects = fitted.groupBy("theme_id").agg(
        _shrink_effect(_median(residual), count(residual), THEME_PRIOR_WEIGHT).alias(
            "theme_effect"
        )
    )
    theme_log_price = col("trend") + coalesce("theme_effect", lit(0.0))
    set_effect = _shrink_effect(
        col("log_price") - theme_log_price, col("n_training"), SET_PRIOR_WEIGHT
    )
    return skew_join(fitted, theme_effects, ["theme_id"], "left").select(
        "set_num",
        "n_training",
        exp(theme_log_price + set_effect).alias("estimated_price"),
    )


def evaluate_price_estimates(
    estimates: DataFrame, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Return the median absolute error on ``test_df`` for the model and for a median-price baseline."""
    median_price = (
        skew_join(train_df, estimates, ["set_num"], "left_semi")
        .select(_median("price"))
        .scalar()
    )
    predictions = skew_join(test_df, estimates, ["set_num"]).withColumn(
        "usual_price", median_price
    )
    return predictions.agg(
        count("*").alias("n_held_out"),
        _median(F.abs(col("price") - col("estimated_price"))).alias("model_error"),
        _median(F.abs(col("price") - col("usual_price")))
        .cast("double")
        .alias("baseline_error"),
    )


def _build_features() -> list[Column]:
    """Build size and age features. Missing or invalid values are imputed as zero and flagged by an indicator."""
    log_size = log(positive_or_null("num_parts"))
    decades = when(col("year").between(*PLAUSIBLE_YEARS), (col("year") - 2000) / 10)
    features = [
        coalesce(value, lit(0.0))
        for value in (log_size, log_size * log_size, decades, decades * decades)
    ]
    return features + [value.isNull().cast("double") for value in (log_size, decades)]


def _fit_trend(train_df: DataFrame) -> Column:
    """Fit a ridge regression on ``features`` and return its prediction, clipped to the observed log price range."""
    lower_bound, upper_bound = train_df.select(
        F.min("log_price"), F.max("log_price")
    ).first()
    if lower_bound == upper_bound:
        return lit(lower_bound).cast("double")
    regression = LinearRegression(labelCol="log_price", regParam=RIDGE_PENALTY)
    model = regression.fit(
        train_df.select("log_price", array_to_vector(col("features")).alias("features"))
    )
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return greatest(
        lit(lower_bound), least(lit(upper_bound), sum(terms, lit(model.intercept)))
    )


def _median(column: Column | str) -> Column:
    return percentile_approx(column, 0.5)


def _shrink_effect(effect: Column, n_samples: Column, prior_weight: int) -> Column:
    return coalesce(effect * n_samples / (n_samples + prior_weight), lit(0.0))
