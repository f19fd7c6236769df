"""Streaming jobs that curate and monitor the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    size,
    unix_micros,
    when,
)

from setlake.functions.values import (
    SECONDS_PER_HOUR,
    all_not_null,
    total,
    utc_date,
    utc_hour,
)
from setlake.landing.manifest import get_daily_inputs
from setlake.operators.joins import skew_join
from setlake.operators.merge import union_by_name
from setlake.session import run_concurrently
from setlake.sources.datasets import DAILY_INPUTS, OWNED_PAGES
from setlake.sources.lake import Lake
from setlake.star.pages import n_elements
from setlake.streaming.job import StreamJob
from setlake.streaming.partitioned import PartitionedTable


class CuratedPages(StreamJob):
    """Stores each owned-set page unchanged and exactly once, despite late or duplicate deliveries."""

    name = "curated_pages"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._pages = PartitionedTable(
            lake.curated_history(OWNED_PAGES), OWNED_PAGES.schema, "drop_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._pages.append_unseen(
            batch_df, "page_id", batch_id, self._pages.partitions_of(batch_df)
        )

    def result(self) -> DataFrame:
        return self._pages.read_all()

    def daily_volume(self) -> DataFrame:
        """Return daily counts of stored pages, failed API calls, elements and distinct owners."""
        pages = self.result().select("drop_date", "user_id", n_elements())
        return pages.groupBy("drop_date").agg(
            *_volume_aggregates(), count_distinct("user_id").alias("n_owners")
        )


class HourlyFetches(StreamJob):
    """Counts pages, failures, elements and late arrivals by UTC fetch hour."""

    name = "hourly_fetches"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        partitioning = "fetch_date", utc_date("hour_start")
        self._calls = PartitionedTable(
            lake.state("FetchedPages"),
            "page_id bigint, hour_start timestamp, n_elements int, is_late boolean",
            *partitioning,
        )
        self._hours = PartitionedTable(
            lake.cleansed("HourlyFetches"),
            "hour_start timestamp, n_pages bigint, n_failed bigint, n_elements bigint, n_late bigint",
            *partitioning,
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        is_late = (
            unix_micros("landed_at") - unix_micros("fetched_at")
            > SECONDS_PER_HOUR * 10**6
        )
        return pages.select(
            "page_id",
            utc_hour("fetched_at").alias("hour_start"),
            n_elements(),
            is_late.alias("is_late"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self._calls.partitions_of(batch_df)
        self._calls.append_unseen(batch_df, "page_id", batch_id, partitions)
        # Recompute the affected partitions instead of incrementing their counts, so batch retries are idempotent.
        by_hour = self._calls.read(partitions).groupBy("hour_start")
        self._hours.overwrite(
            by_hour.agg(*_volume_aggregates(), count_if("is_late").alias("n_late"))
        )

    def result(self) -> DataFrame:
        return self._hours.read_all()


class PagesWithProfiles(StreamJob):
    """Joins each page to all of its owner's profiles from the same day, regardless of arrival order.

    Each micro-batch uses a batch join, which can spread a skewed key (a dealer's pages) across tasks. A
    stream-stream join would keep all rows for an owner and day in one state partition.
    """

    name = "pages_with_profiles"
    _OWNER_DAY = ("user_id", "drop_date")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        key_ddl = "user_id bigint, drop_date date"
        date_col = "drop_date"
        self._pages = PartitionedTable(
            lake.state("SeenPages"),
            f"page_id bigint, {key_ddl}, n_elements int",
            date_col,
        )
        self._profiles = PartitionedTable(
            lake.state("SeenProfiles"),
            f"fetch_id bigint, {key_ddl}, username string, batch_id bigint",
            date_col,
        )
        self._pairs = PartitionedTable(
            lake.cleansed("PagesWithProfiles"),
            f"page_id bigint, fetch_id bigint, {key_ddl}, username string, n_elements int",
            date_col,
        )

    def prepare(self, pages: DataFrame, profiles: DataFrame) -> DataFrame:
        streams = [
            pages.select("page_id", *self._OWNER_DAY, n_elements()),
            profiles.select("fetch_id", *self._OWNER_DAY, "username"),
        ]
        return union_by_name(streams).filter(col("user_id").isNotNull())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = batch_df.filter(col("page_id").isNotNull()).drop("fetch_id", "username")
        profiles = batch_df.filter(col("fetch_id").isNotNull()).withColumn(
            "batch_id", lit(batch_id)
        )
        partitions = self._pairs.partitions_of(batch_df)
        run_concurrently(
            self.lake.spark,
            [
                lambda: self._pages.append_unseen(
                    pages, "page_id", batch_id, partitions
                ),
                lambda: self._profiles.append_unseen(
                    profiles, "fetch_id", batch_id, partitions
                ),
            ],
        )
        earlier_profiles = self._profiles.read(partitions).filter(
            col("batch_id") < batch_id
        )
        join_inputs = [
            (
                self._pages.read(partitions),
                self._profiles.added_by(batch_id, partitions),
            ),
            (self._pages.added_by(batch_id, partitions), earlier_profiles),
        ]
        self._pairs.append(
            union_by_name(skew_join(*sides, self._OWNER_DAY) for sides in join_inputs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._pairs.read_all()


class LandingReadiness(StreamJob):
    """Tracks which daily load inputs have landed, and the latest arrival time, for each root and day."""

    name = "landing_readiness"

    # Maps each input to its arrival timestamp column.
    _ARRIVALS = {
        str(dataset): f"{dataset.source}_{dataset.name}_at".lower()
        for dataset in DAILY_INPUTS
    }

    def __init__(self, lake: Lake):
        super().__init__(lake)
        arrivals_ddl = ", ".join(
            f"{column} timestamp" for column in self._ARRIVALS.values()
        )
        self._days = PartitionedTable(
            lake.cleansed("LandingArrivals"),
            f"root string, drop_date date, {arrivals_ddl}",
            "drop_date",
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        arrival_cols = (
            when(col("input") == name, col("modified_at")).alias(column)
            for name, column in self._ARRIVALS.items()
        )
        return get_daily_inputs(files).select("root", "drop_date", *arrival_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.merge(batch_df, self._latest_arrivals)

    def result(self) -> DataFrame:
        arrival_cols = list(self._ARRIVALS.values())
        missing_inputs = (
            when(col(column).isNull(), name) for name, column in self._ARRIVALS.items()
        )
        return self._days.read_all().select(
            "root",
            "drop_date",
            size(array_compact(array(*arrival_cols))).alias("n_inputs"),
            concat_ws(",", *missing_inputs).alias("missing"),
            when(all_not_null(*arrival_cols), greatest(*arrival_cols)).alias(
                "ready_at"
            ),
        )

    def _latest_arrivals(self, arrivals: DataFrame) -> DataFrame:
        aggregates = (F.max(column).alias(column) for column in self._ARRIVALS.values())
        return arrivals.groupBy("root", "drop_date").agg(*aggregates)


def _volume_aggregates() -> list[Column]:
    """Return aggregates that count pages, failures and elements. Requires an ``n_elements`` column."""
    return [
        count("*").alias("n_pages"),
        count_if(col("n_elements").isNull()).alias("n_failed"),
        total("n_elements").alias("n_elements"),
    ]
