"""Parse files into records and flag each record as valid or malformed."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode_outer, get, size, split, when

from setlake.functions import csv_text, json_text
from setlake.operators.columns import with_column_evaluated_once
from setlake.operators.merge import union_by_name
from setlake.operators.spreading import ensure_parallelism


def filter_files_by_suffix(files: DataFrame, *suffixes: str) -> DataFrame:
    return files.filter(
        reduce(operator.or_, (col("path").endswith(suffix) for suffix in suffixes))
    )


def csv_records(files: DataFrame, *carried: str) -> DataFrame:
    """Return one row per raw ``record``, with ``fields``, ``path``, ``header`` and the ``carried`` columns.

    ``is_good`` indicates whether a record has as many fields as the header. It is null for header rows,
    including repeated ones, and for the placeholder row of a file with no records.
    """
    with_records = ensure_parallelism(files, "path").withColumn(
        "records", csv_text.records(col("content"))
    )
    with_header = with_records.withColumn("header", csv_text.fields(get("records", 0)))
    records = with_header.select(
        "path", *carried, "header", explode_outer("records").alias("record")
    )
    return with_column_evaluated_once(
        records, "fields", csv_text.fields(col("record"))
    ).withColumn(
        "is_good",
        when(col("fields") != col("header"), size("fields") == size("header")),
    )


def json_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Return one row per ``line``, with ``path`` and the ``carried`` columns.

    ``is_good`` indicates whether the line is a single JSON object. It is null for blank lines and for
    the placeholder row of an unreadable file.
    """
    lines = ensure_parallelism(files, "path").select(
        "path", *carried, explode_outer(split("content", "\n")).alias("line")
    )
    line = col("line")
    return with_column_evaluated_once(
        lines,
        "is_good",
        when(~json_text.is_blank(line), json_text.is_json_object(line)),
    )


def audit(files: DataFrame) -> DataFrame:
    """Count the valid and rejected records in every CSV and JSON file, and assign each file a status."""
    flagged_files = files.withColumn("is_unreadable", col("content").isNull())
    validated_records = union_by_name(
        parse(filter_files_by_suffix(flagged_files, suffix), "is_unreadable").select(
            "path", "is_unreadable", "is_good"
        )
        for suffix, parse in ((".csv", csv_records), (".json", json_lines))
    )
    n_good = count_if("is_good")
    n_rejected = count_if(~col("is_good"))
    status = (
        when(col("is_unreadable"), "unreadable")
        .when(n_good + n_rejected == 0, "empty")
        .when(n_rejected == 0, "ok")
        .when(n_good == 0, "rejected")
        .otherwise("partial")
    )
    file_stats = validated_records.groupBy("path", "is_unreadable").agg(
        n_good.alias("n_good"), n_rejected.alias("n_rejected"), status.alias("status")
    )
    return file_stats.drop("is_unreadable")
