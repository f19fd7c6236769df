"""Streaming version of the single-owner daily load, consuming all four feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, explode, lit

from setlake.operators.joins import anti_join
from setlake.operators.materialize import materialize
from setlake.operators.merge import union_by_name
from setlake.operators.spreading import explode_range
from setlake.session import create_small_df, run_concurrently
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.star import dimensions, facts, model
from setlake.streaming.job import StreamJob
from setlake.streaming.partitioned import PartitionedTable

WAITING_TABLE = "WaitingDays"

# Fact segments written by this job are named with this prefix followed by the date.
_DAY_PREFIX = "day-"

# Columns retained from each feed, in addition to ``drop_date``.
_RETAINED_SCHEMAS = {
    datasets.SETS: "set_num string, name string, year int, theme_id bigint, num_parts int, img_url string",
    datasets.THEMES: "id bigint, name string",
    datasets.OWNER_PROFILE: "user_id bigint",
    datasets.OWNED_PAGES: "set_numbers array<string>",
}


class DailyStar(StreamJob):
    """Maintains the same star schema as daily loads run in date order, regardless of arrival order or batching.

    A day is loaded once all four feeds have rows for it; until then the ``WaitingDays`` audit table lists
    its missing feeds. Each day's facts form one segment. New rows can only affect the facts for their own
    day and later days, so a batch recomputes only those segments, usually just one.
    """

    name = "daily_star"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self._fact = lake.cleansed(model.OWNED_SETS)
        self._feeds = {
            dataset: PartitionedTable(
                lake.state(f"Arrived/{dataset}"),
                f"drop_date date, {columns}",
                "drop_date",
            )
            for dataset, columns in _RETAINED_SCHEMAS.items()
        }
        self._starting_numbers: DataFrame | None = None
        self._fact_left_at: str | None = None

    def prepare(
        self, sets: DataFrame, themes: DataFrame, profiles: DataFrame, pages: DataFrame
    ) -> DataFrame:
        streams = (
            sets,
            themes,
            profiles,
            pages.withColumn("set_numbers", col("results.set.set_num")),
        )
        return union_by_name(
            stream.select(lit(str(dataset)).alias("feed"), *feed_table.columns)
            for stream, (dataset, feed_table) in zip(streams, self._feeds.items())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_days = self._feeds[datasets.SETS].partitions_of(batch)
        append_jobs = [
            partial(
                feed_table.append, batch.filter(col("feed") == str(dataset)), batch_id
            )
            for dataset, feed_table in self._feeds.items()
        ]
        run_concurrently(self.lake.spark, append_jobs)

        days_by_feed = {
            dataset: feed_table.partitions()
            for dataset, feed_table in self._feeds.items()
        }
        ready_days = sorted(set.intersection(*days_by_feed.values()))
        jobs = [partial(self._report_waiting, days_by_feed)]
        if changed_days := batch_days.intersection(ready_days):
            jobs.append(
                partial(
                    self._load_facts,
                    [day for day in ready_days if day >= min(changed_days)],
                )
            )
        if not self.lake.cleansed(model.SETS).exists() or changed_days.intersection(
            ready_days[-1:]
        ):
            jobs.append(partial(self._replace_dimensions, ready_days[-1:]))
        run_concurrently(self.lake.spark, jobs)

    def result(self) -> DataFrame:
        return self._fact.read()

    def sets_dimension(self) -> DataFrame:
        sets_table = self.lake.cleansed(model.SETS)
        return (
            sets_table.read()
            if sets_table.exists()
            else self._dimensions([])[model.SETS]
        )

    def _load_facts(self, days: list[str]) -> None:
        owner_id = facts.get_sole_owner(
            self._feeds[datasets.OWNER_PROFILE].read(days[-1:])
        )
        segments = [_DAY_PREFIX + day for day in days]
        pages = self._feeds[datasets.OWNED_PAGES].read(days)
        listings = pages.select("drop_date", explode("set_numbers").alias("set_num"))
        daily_counts = listings.groupBy("set_num", "drop_date").agg(
            count("*").alias("copies")
        )
        self._fact.recover()
        unmatched = anti_join(
            daily_counts, self._numbers_outside(segments), ["set_num"]
        )
        first_arrivals = facts.select_first_arrivals(
            unmatched, "drop_date", one_per_day=True
        )
        new_facts = explode_range(first_arrivals, lit(1), col("copies"), "copy").select(
            *facts.fact_columns(owner_id, col("drop_date")),
            concat(lit(_DAY_PREFIX), col("drop_date").cast("string")).alias("segment"),
        )
        if len(segments) == 1:
            self._fact.put_segment(
                new_facts.drop("segment").hint("rebalance"), *segments
            )
        else:
            self._fact.exchange(self._fact.entries(segments), new_facts)
        facts.assign_owner(self._fact, owner_id)
        self._fact_left_at = self._fact.revision()

    def _numbers_outside(self, day_segments: list[str]) -> DataFrame:
        """Return the set numbers in the fact table, excluding the rows in ``day_segments``.

        Batches never change the set numbers in the baseline segments (those not written by this job), so these
        are deduplicated once per run, and again only if the table's revision has changed since the last batch.
        """
        all_segments = self._fact.segments()
        baseline_segments = [
            name for name in all_segments if not name.startswith(_DAY_PREFIX)
        ]
        if self._fact.revision() != self._fact_left_at:
            baseline_facts = self._fact.read_without(
                set(all_segments).difference(baseline_segments)
            )
            self._starting_numbers = materialize(
                baseline_facts.select("set_num").distinct()
            )
        other_daily_facts = self._fact.read_without([*baseline_segments, *day_segments])
        return union_by_name(
            [self._starting_numbers, other_daily_facts.select("set_num")]
        )

    def _dimensions(self, days: list[str]) -> dict[str, DataFrame]:
        """Build the dimensions for the single day in ``days``, or empty dimensions if the list is empty."""
        sets, themes, profiles, _ = (
            feed_table.read(days) for feed_table in self._feeds.values()
        )
        end_date = date.fromisoformat(days[0]) if days else lit(None).cast("date")
        return {
            model.PROFILE: dimensions.profile_dimension(profiles),
            model.DATE: dimensions.date_dimension(self.lake.spark, end=end_date),
            model.SETS: dimensions.sets_dimension(sets, themes),
        }

    def _replace_dimensions(self, days: list[str]) -> None:
        for name, df in self._dimensions(days).items():
            self.lake.cleansed(name).replace(df, *map(dimensions.drop_segment, days))

    def _report_waiting(self, days_by_feed: dict[datasets.Dataset, set[str]]) -> None:
        incomplete_days = [
            (
                date.fromisoformat(day),
                ", ".join(
                    str(dataset)
                    for dataset in days_by_feed
                    if day not in days_by_feed[dataset]
                ),
            )
            for day in set.union(*days_by_feed.values())
            - set.intersection(*days_by_feed.values())
        ]
        self.lake.audit(WAITING_TABLE).replace(
            create_small_df(
                self.lake.spark, "drop_date date, missing string", incomplete_days
            )
        )
