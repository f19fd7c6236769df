"""Owner segmentation by number of sets, mean set size and mean release year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialize

# K-means stops when no center moves by more than this many standard deviations.
CENTER_TOLERANCE = 0.01
MAX_ITERATIONS = 100


def build_collector_profiles(facts: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each owner's count of distinct valid sets, with their mean piece count and year."""
    valid_sets = sets.filter("num_parts >= 0 AND year > 0").select(
        "set_num", "num_parts", "year"
    )
    return (
        skew_join(
            facts.select("profile_id", "set_num").dropna().distinct(),
            valid_sets,
            ["set_num"],
        )
        .groupBy("profile_id")
        .agg(
            count("*").alias("n_sets"),
            avg("num_parts").alias("mean_pieces"),
            avg("year").alias("mean_year"),
        )
    )


def segment_collectors(
    profiles: DataFrame, n_segments: int, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` label to ``profiles`` using k-means on standardized features."""
    profiles = materialize(profiles)
    features = [log1p("n_sets"), log1p("mean_pieces"), col("mean_year")]
    moments = profiles.select(
        *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=n_segments,
        seed=seed,
        tol=CENTER_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
