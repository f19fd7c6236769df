"""Account history: the changes that an SCD Type 1 refresh of Profile overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from setlake.operators.ranking import latest_per_key, with_lag_or_lead


def build_profile_history(profile_drops_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version whenever an account's username or region changes.

    Fetches with the same timestamp are deduplicated by highest ``fetch_id``. ``valid_to`` is exclusive, and null
    for the current version. Fetches per account are unbounded, so no single window partition holds them all.
    """
    fetches_df = latest_per_key(
        profile_drops_df.dropna(subset="user_id"),
        ["user_id", "fetched_at"],
        ["fetch_id"],
    )
    df = fetches_df.select(
        "user_id",
        col("fetched_at").alias("valid_from"),
        struct("username", "home_region").alias("values"),
    )
    window = (["user_id"], ["valid_from"])
    changes_df = (
        with_lag_or_lead(df, *window, col("values"), "before")
        .filter("NOT values <=> before")
        .drop("before")
    )
    history_df = with_lag_or_lead(
        changes_df, *window, col("valid_from"), "valid_to", step=1
    )
    return history_df.select(
        "user_id",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "values.*",
    )
