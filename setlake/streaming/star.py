"""Streaming jobs that maintain the dimension and fact tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, when

from setlake.session import create_empty_df, run_concurrently
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.merging import merge_into
from setlake.star import dimensions, facts, model, pages
from setlake.streaming.job import StreamJob
from setlake.streaming.partitioned import PartitionedTable


class SetsDimension(StreamJob):
    """Syncs the lake's Sets table with the latest catalog drop, which may span several batches.

    Theme names come from ``themes`` if provided; otherwise each batch reads them from the lake's curated table.
    """

    name = "sets_dimension"
    caches_batch = False

    def __init__(self, lake: Lake, themes: DataFrame | None = None):
        super().__init__(lake)
        self._sets = lake.cleansed(model.SETS)
        self._themes = themes

    def prepare(self, sets: DataFrame) -> DataFrame:
        return sets.select("drop_date", *datasets.SETS.required)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_date = batch_df.select(F.max("drop_date")).first()[0]
        if latest_date is None:
            return
        # Every job prefixes segment names with the drop date. A segment from a batch load contains the full drop.
        prefix = dimensions.drop_segment(latest_date)
        segments = self._sets.segments()
        stored_prefix = max(
            (
                s[: len(prefix)]
                for s in segments
                if s.startswith(dimensions.drop_segment(""))
            ),
            default="",
        )
        if prefix >= stored_prefix and prefix not in segments:
            write = self._sets.append if prefix == stored_prefix else self._sets.replace
            write(
                self._dimension(batch_df.filter(col("drop_date") == latest_date)),
                f"{prefix}-batch-{batch_id}",
            )

    def result(self) -> DataFrame:
        if not self._sets.exists():
            return self._dimension(
                create_empty_df(self.lake.spark, datasets.SETS.schema)
            )
        return self._sets.read()

    def _dimension(self, sets: DataFrame) -> DataFrame:
        themes = (
            self.lake.curated(datasets.THEMES).read()
            if self._themes is None
            else self._themes
        )
        return dimensions.sets_dimension(sets, themes)


class CurrentProfiles(StreamJob):
    """Maintains the ``CurrentProfiles`` view, which has the latest profile for each account.

    Each batch appends one row per account it contains to the backing table, so write cost scales with batch
    size. Once a bucket exceeds ``max_writes`` writes, it is compacted to one row per account. ``buckets``
    must not change for an existing lake.
    """

    name = "current_profiles"

    _MOST_RECENT = """
        SELECT user_id, latest.username, latest.home_region, latest.fetched_at, first_seen, latest.last_seen,
               latest.fetch_id
        FROM (
            SELECT user_id, min(first_seen) AS first_seen,
                   max(struct(last_seen, fetched_at, fetch_id, username, home_region)) AS latest
            FROM {changes} GROUP BY user_id
        )
    """

    def __init__(self, lake: Lake, buckets: int = 8, max_writes: int = 16):
        super().__init__(lake)
        self._max_writes = max_writes
        self._changes = PartitionedTable(
            lake.cleansed("ProfileChanges"),
            "user_id bigint, username string, home_region string, fetched_at timestamp,"
            " first_seen date, last_seen date, fetch_id bigint",
            "bucket",
            pmod(F.hash("user_id"), lit(buckets)),
        )
        self._quarantine = PartitionedTable(
            lake.quarantine("Profiles"), datasets.ACCOUNT_PROFILES.schema, "drop_date"
        )
        lake.define_view(
            "CurrentProfiles", self._MOST_RECENT.format(changes="ProfileChanges")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_owner = col("user_id").isNotNull()
        valid_df = batch_df.filter(has_owner).withColumns(
            dict.fromkeys(("first_seen", "last_seen"), col("drop_date"))
        )
        self._changes.table.recover()
        run_concurrently(
            self.lake.spark,
            [
                lambda: self._changes.append(self._most_recent(valid_df), batch_id),
                lambda: self._quarantine.append(batch_df.filter(~has_owner), batch_id),
            ],
        )
        buckets = self._changes.partitions()
        if buckets_to_compact := [
            bucket
            for bucket in buckets
            if self._changes.n_writes(bucket) > self._max_writes
        ]:
            self._changes.overwrite(
                self._most_recent(self._changes.read(buckets_to_compact))
            )

    def result(self) -> DataFrame:
        return self.lake.spark.table(f"{self.lake.database}.CurrentProfiles").drop(
            "fetch_id"
        )

    def _most_recent(self, changes: DataFrame) -> DataFrame:
        return changes.sparkSession.sql(self._MOST_RECENT, changes=changes)


class FactMerge(StreamJob):
    """Merges each owner's newly listed sets into the lake's OwnedSets table.

    A new row takes the date of the earliest page that lists it, even if that page arrives late. Each
    batch appends its own segment. A late page rewrites only the affected files and never modifies
    rows written by other jobs.
    """

    name = "fact_merge"
    caches_batch = False
    _SEGMENT_PREFIX = "stream-"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._fact = lake.cleansed(model.OWNED_SETS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return pages.extract_owned_pairs(stream, "drop_date").withColumnRenamed(
            "user_id", "Profile_ID"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_listed_df = batch_df.groupBy(*facts.OWNER_SET_KEYS).agg(
            F.min("drop_date").alias("listed_on")
        )
        is_streamed = col("segment").startswith(self._SEGMENT_PREFIX)
        merge_into(
            self._fact,
            first_listed_df.select(
                facts.fact_columns(col("Profile_ID"), col("listed_on"))
            ),
            facts.OWNER_SET_KEYS,
            f"{self._SEGMENT_PREFIX}{uuid.uuid4().hex}",
            update={
                "Date": when(is_streamed, least("Date", "source.Date")).otherwise(
                    col("Date")
                )
            },
        )

    def result(self) -> DataFrame:
        return self._fact.read()
