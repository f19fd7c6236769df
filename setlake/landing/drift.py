"""Detection of unchanged content and header drift between consecutive landing files.

Files are compared with earlier files of the same name in the same dataset directory. There is at most one
per day, so window partitions are bounded by the number of days, and only a digest or header is shuffled per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    lag,
    lit,
    sha2,
    sort_array,
    split,
    when,
)

from setlake.functions import csv_text
from setlake.landing.manifest import DATASET_KEY_COLUMNS, get_dated_files
from setlake.landing.records import filter_files_by_suffix


def detect_unchanged_files(files: DataFrame) -> DataFrame:
    """Report whether each CSV or JSON file is identical to the previous one, and when its content last changed."""
    digests = get_dated_files(
        filter_files_by_suffix(files, ".csv", ".json")
    ).withColumn("digest", sha2("content", 256))
    with_previous = digests.withColumns(
        {
            "previous_date": _previous_value("drop_date"),
            "unchanged": coalesce(
                col("digest") == _previous_value("digest"), lit(False)
            ),
        }
    )
    last_changed_date = F.max(when(~col("unchanged"), col("drop_date"))).over(
        _file_history_window()
    )
    return with_previous.select(
        "path", "previous_date", "unchanged", last_changed_date.alias("same_since")
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return CSV files whose header differs from the previous file's, reporting added, removed or reordered columns."""
    headers = get_dated_files(filter_files_by_suffix(files, ".csv")).withColumn(
        "header", csv_text.first_non_empty_line(col("content"))
    )
    with_previous = headers.filter(col("header") != "").withColumns(
        {
            "previous_date": _previous_value("drop_date"),
            "previous_header": _previous_value("header"),
        }
    )
    new_cols = split("header", ",")
    old_cols = split("previous_header", ",")
    return with_previous.filter(col("header") != col("previous_header")).select(
        "path",
        "previous_date",
        array_join(sort_array(array_except(new_cols, old_cols)), ",").alias("added"),
        array_join(sort_array(array_except(old_cols, new_cols)), ",").alias("removed"),
        (
            array_intersect(new_cols, old_cols) != array_intersect(old_cols, new_cols)
        ).alias("reordered"),
    )


def _file_history_window() -> WindowSpec:
    return Window.partitionBy(*DATASET_KEY_COLUMNS, "file_name").orderBy("drop_date")


def _previous_value(col_name: str) -> Column:
    return lag(col_name).over(_file_history_window())
