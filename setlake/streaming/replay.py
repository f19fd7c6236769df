"""Replay archived tables through a streaming job in arrival order."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from setlake.session import run_concurrently
from setlake.sources.landing_zone import MICROSECOND_TIMESTAMPS
from setlake.sources.storage import StoragePath, temporary_folder
from setlake.streaming.job import StreamJob

WAVES = 3


@dataclass(frozen=True)
class Feed:
    """A table to replay, with its arrival time column and file format."""

    rows: DataFrame
    arrived_at: str = "landed_at"
    file_format: str = "parquet"


def replay(job: StreamJob, *feeds: Feed) -> DataFrame:
    """Deliver the feeds in ``WAVES`` batches of files, restarting the job for each, and return its final output."""
    spark = job.lake.spark
    with temporary_folder(spark) as root:
        folders = [root / f"feed-{i}" for i in range(len(feeds))]
        streams = run_concurrently(
            spark, [partial(_prepare_waves, *args) for args in zip(feeds, folders)]
        )
        for wave in range(WAVES):
            for folder in folders:
                _deliver_wave(folder, wave)
            job.start(*streams).awaitTermination()
    return job.result()


def _prepare_waves(feed: Feed, folder: StoragePath) -> DataFrame:
    """Stage a feed in roughly equal batches by arrival time, and return the file stream that will read them."""
    df = feed.rows
    quantiles = [wave / WAVES for wave in range(1, WAVES)]
    boundaries = df.select(percentile_approx(feed.arrived_at, quantiles, 100)).scalar()
    wave = sum(
        (col("_cuts")[i] < col(feed.arrived_at)).cast("int")
        for i in range(len(quantiles))
    )
    df.withColumn("_cuts", boundaries).withColumn("wave", wave).drop(
        "_cuts"
    ).write.save(
        str(folder / "waiting"),
        feed.file_format,
        partitionBy="wave",
        **MICROSECOND_TIMESTAMPS,
    )
    input_dir = folder / "inbox"
    input_dir.make_folder()
    return df.sparkSession.readStream.load(
        str(input_dir),
        feed.file_format,
        df.schema,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )


def _deliver_wave(folder: StoragePath, wave: int) -> None:
    staging_dir = folder / "waiting" / f"wave={wave}"
    if staging_dir.exists():
        staging_dir.move_to(folder / "inbox" / f"wave-{wave}")
