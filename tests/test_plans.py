"""Check physical plans for the optimizations that keep jobs fast on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, spark_partition_id, when

from setlake.landing import queries as landing
from setlake.landing.records import csv_records
from setlake.operators.joins import anti_join_unique, skew_join, anti_join
from setlake.operators.ranking import latest_per_key
from setlake.operators.spreading import many_to_many_join, ensure_parallelism
from setlake.sources.archive import Archive
from setlake.star import queries as star
from tests.helpers import final_plan, jan, settings

# Simulate terabyte-scale planning on a few megabytes: disable automatic broadcasts and treat a hot key as skew.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def get_scan_schemas(df) -> list[str]:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return re.findall(r"ReadSchema: (\S+)", final_plan(df))


def test_skew_join_splits_hot_key_across_partitions(spark):
    n = col("id")
    key = when(n % 3 == 0, 0).otherwise(n % 5000).alias("key")
    df = spark.range(120_000, numPartitions=16).select(
        key, md5(n.cast("string")).alias("payload")
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("payload"))
            .collect()
        )
    partition_sizes = [row[1] for row in partition_stats]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_latest_per_key_deduplicates_before_shuffle(spark):
    df = spark.range(1000).withColumn("key", col("id") % 3)
    _, pre_shuffle_plan = final_plan(latest_per_key(df, ["key"], ["id"])).split(
        "Exchange"
    )
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_anti_join_unique_shuffles_each_side_once(spark):
    left_df, right_df = (
        spark.range(1000).select((col("id") % n).alias("key")) for n in (7, 5)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            final_plan(anti_join_unique(left_df.distinct(), right_df, ["key"])).count(
                "Exchange"
            )
            == 2
        )


def test_anti_join_reads_only_join_key_from_fact_table(spark, messy_dir):
    source_df = spark.range(9).select(col("id").cast("string").alias("set_num"))
    unmatched_df = anti_join(
        source_df, Archive(spark, messy_dir).table("owned_facts"), ["set_num"]
    )
    assert get_scan_schemas(unmatched_df) == ["struct<set_num:string>"]


def test_flatten_owned_sets_prunes_unused_nested_fields(spark, messy_dir):
    (schema,) = get_scan_schemas(star.flatten_owned_sets(spark, messy_dir))
    assert schema.endswith(
        "results:array<struct<quantity:int,set:struct<set_num:string>>>>"
    )


def test_landing_manifest_does_not_read_file_content(spark, messy_dir):
    (schema,) = get_scan_schemas(landing.landing_manifest(spark, messy_dir))
    assert "content" not in schema


def test_drop_date_filter_is_pushed_down_to_scan(spark, messy_dir):
    assert "EqualTo(drop_date,2025-01-03)" in final_plan(
        Archive(spark, messy_dir).drop("set_drops", jan(3))
    )


def test_filter_does_not_parse_csv_records_twice(spark, messy_dir):
    valid_df = csv_records(Archive(spark, messy_dir).table("landing_files")).filter(
        "is_good"
    )
    assert final_plan(valid_df).count("split(record#") == 1


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in final_plan(
        ensure_parallelism(spark.range(99, numPartitions=parallelism), "id")
    )


@pytest.mark.parametrize("n_hot_partners", [20, 3000])
def test_many_to_many_join_splits_hot_key_without_broadcast_or_skew_thresholds(
    spark, n_hot_partners
):
    n = col("id")
    owners_df = spark.range(30_000).select(
        when(n % 3 == 0, 0).otherwise(n).alias("key"), n.alias("owner")
    )
    pieces_df = spark.range(30_000).select(
        when(n < n_hot_partners, 0).otherwise(n).alias("key"), n.alias("piece")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = many_to_many_join(
            owners_df,
            pieces_df,
            "key",
            block_size=32,
            pairs_per_task=n_hot_partners * 500,
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == owners_df.join(pieces_df, "key").count()
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)
