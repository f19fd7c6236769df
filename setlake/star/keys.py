"""Stable integer surrogate keys for sets and accounts. Every fact row resolves to exactly one of each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, greatest, lit, month, year

from setlake.operators.joins import anti_join_unique, skew_join
from setlake.operators.ranking import rank_all
from setlake.sources.lake import Lake
from setlake.sources.table import Table

UNKNOWN_KEY = -1


class SurrogateKeyTable:
    """A persisted mapping from the ``natural`` key column to a surrogate ``key``. Null maps to ``UNKNOWN_KEY``."""

    def __init__(self, table: Table, natural: str, key: str):
        self.table = table
        self.natural = natural
        self.key = key

    @classmethod
    def of_sets(cls, lake: Lake) -> SurrogateKeyTable:
        return cls(lake.cleansed("SetKeys"), "set_num", "SetKey")

    @classmethod
    def of_accounts(cls, lake: Lake) -> SurrogateKeyTable:
        return cls(lake.cleansed("ProfileKeys"), "user_id", "ProfileKey")

    def extend(self, drops: DataFrame) -> None:
        """Append consecutive surrogate keys for new natural keys, ordered by first ``drop_date``, then by value.

        Existing keys never change. Numbering uses a range-partitioned sort, so no single task holds all new values.
        """
        if not self.table.exists():
            null_natural_key = (
                lit(None).cast(drops.schema[self.natural].dataType).alias(self.natural)
            )
            self.table.create(
                drops.sparkSession.range(UNKNOWN_KEY, 0, numPartitions=1)
                .toDF(self.key)
                .select("*", null_natural_key)
            )
        existing = self.table.read()
        first_seen = (
            drops.dropna(subset=self.natural)
            .groupBy(self.natural)
            .agg(F.min("drop_date").alias("first_date"))
        )
        ranked = rank_all(
            anti_join_unique(first_seen, existing, [self.natural]),
            [],
            ["first_date", self.natural],
        )
        max_key = greatest(existing.select(F.max(self.key)).scalar(), lit(0))
        if not ranked.isEmpty():
            self.table.append(
                ranked.select((max_key + col("rank")).alias(self.key), self.natural),
                uuid.uuid4().hex,
            )

    def look_up(self, df: DataFrame, join_key: str) -> DataFrame:
        keyed = skew_join(
            df,
            self.table.read().withColumnRenamed(self.natural, join_key),
            [join_key],
            "left",
        )
        return keyed.fillna({self.key: UNKNOWN_KEY})


def with_surrogate_keys(
    facts: DataFrame, set_keys: SurrogateKeyTable, account_keys: SurrogateKeyTable
) -> DataFrame:
    """Prepend ``SetKey``, ``ProfileKey`` and ``DateKey`` (a yyyymmdd integer) to each fact row."""
    date_key = (
        year("owned_date") * 10_000
        + month("owned_date") * 100
        + dayofmonth("owned_date")
    )
    keyed = account_keys.look_up(set_keys.look_up(facts, "set_num"), "profile_id")
    return keyed.select(
        set_keys.key,
        account_keys.key,
        coalesce(date_key, lit(UNKNOWN_KEY)).alias("DateKey"),
        *facts.columns,
    )
