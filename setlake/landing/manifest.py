"""Track landed and missing files based on their paths, without reading file contents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from setlake.functions import paths
from setlake.functions.values import utc_date
from setlake.operators.columns import with_column_evaluated_once
from setlake.sources.datasets import DAILY_INPUTS, SOURCE_FORMATS

DATASET_KEY_COLUMNS = ["root", "source", "dataset"]

_PATH_SEGMENT_POSITIONS = {"root": 1, "source": 2, "dataset": 3, "file_name": -1}


def with_path_parts(files: DataFrame) -> DataFrame:
    """Add ``drop_date``, ``root``, ``source``, ``dataset`` and ``file_name``. All are null for an invalid path."""
    path = col("path")
    is_valid = col("drop_date").isNotNull()
    return with_column_evaluated_once(
        files, "drop_date", paths.drop_date(path)
    ).withColumns(
        {
            name: when(is_valid, paths.segment(path, position))
            for name, position in _PATH_SEGMENT_POSITIONS.items()
        }
    )


def get_dated_files(files: DataFrame) -> DataFrame:
    """Return the files in a valid date partition, with their parsed path columns."""
    return with_path_parts(files).filter(col("drop_date").isNotNull())


def get_daily_inputs(files: DataFrame) -> DataFrame:
    """Return the dated files read by the daily load, with ``input`` set to ``source/dataset``."""
    inputs = get_dated_files(
        files.filter(paths.is_dataset_file(col("path"), DAILY_INPUTS))
    )
    return inputs.withColumn("input", concat_ws("/", "source", "dataset"))


def build_file_manifest(files: DataFrame) -> DataFrame:
    """List every file with its landing location and the number of days it arrived after its drop date."""
    is_valid = col("drop_date").isNotNull()
    days_late = greatest(datediff(utc_date("modified_at"), "drop_date"), lit(0))
    return with_path_parts(files).select(
        "path",
        is_valid.alias("is_valid"),
        *DATASET_KEY_COLUMNS,
        "drop_date",
        "file_name",
        when(is_valid, days_late).alias("days_late"),
        "size_bytes",
    )


def discover_datasets(files: DataFrame) -> DataFrame:
    """List the dataset folders of known sources, with the expected file name and total and matching file counts."""
    path = col("path")
    path_parts = files.filter(paths.segment(path, 4).isNotNull()).select(
        *(
            paths.segment(path, position).alias(name)
            for name, position in _PATH_SEGMENT_POSITIONS.items()
        )
    )
    expected_name = paths.expected_file_name(col("source"), col("dataset"))
    return (
        path_parts.filter(col("source").isin(*SOURCE_FORMATS))
        .groupBy(*DATASET_KEY_COLUMNS)
        .agg(
            expected_name.alias("file_name"),
            count("*").alias("n_files"),
            count_if(col("file_name") == expected_name).alias("n_named"),
        )
    )


def get_expected_files(files: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the expected landing path of each discovered dataset for each day in a date range."""
    days = explode(
        when(lit(first_day <= last_day), sequence(lit(first_day), lit(last_day)))
    )
    dataset_days = discover_datasets(files).withColumn("drop_date", days)
    path = paths.landing_path(
        *map(col, [*DATASET_KEY_COLUMNS, "drop_date", "file_name"])
    )
    is_daily_input = concat_ws("/", "source", "dataset").isin(*map(str, DAILY_INPUTS))
    return dataset_days.select(
        path.alias("expected_path"),
        *DATASET_KEY_COLUMNS,
        "drop_date",
        is_daily_input.alias("blocks_daily_load"),
    )


def get_files_to_load(files: DataFrame, day: date) -> DataFrame:
    """Return the expected files for one day. ``size_bytes`` and ``modified_at`` are null until a file lands."""
    day_files = files.filter(col("path").contains(f"/{day:%Y/%m/%d}/"))
    landed = day_files.select(
        col("path").alias("expected_path"), "size_bytes", "modified_at"
    )
    return (
        get_expected_files(files, day, day)
        .select("expected_path", *DATASET_KEY_COLUMNS)
        .join(landed, "expected_path", "left")
    )


def find_missing_files(files: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the expected files in a date range that have not landed."""
    landed = files.select(col("path").alias("expected_path"))
    return get_expected_files(files, first_day, last_day).join(
        landed, "expected_path", "left_anti"
    )
