"""Ingestion of files from all landing zones into one curated table, quarantining bad records instead of failing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    from_json,
    get,
    lit,
    nullif,
    size,
    struct,
    when,
)

from setlake.functions import paths
from setlake.functions.values import parse_integer
from setlake.landing.records import csv_records, json_lines
from setlake.operators.materialize import cached
from setlake.session import run_concurrently
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.table import Table

SET_COLUMNS = {
    "set_num": "string",
    "name": "string",
    "year": "int",
    "theme_id": "bigint",
    "num_parts": "int",
    "img_url": "string",
}
THEME_COLUMNS = {"id": "bigint", "name": "string", "parent_id": "bigint"}
OWNED_DOCUMENT_SCHEMA = f"count bigint, results {datasets.OWNED_RESULTS_TYPE}"
PROFILE_DOCUMENT_SCHEMA = "user_id bigint, username string"


def ingest_set_catalogs(files: DataFrame, lake: Lake) -> Table:
    """Write the typed rows of every ``sets.csv`` with their source paths, and quarantine malformed records."""
    records = csv_records(
        files.filter(paths.is_dataset_file(col("path"), [datasets.SETS]))
    )
    error_struct = struct(
        "record", size("fields").alias("n_fields"), size("header").alias("n_expected")
    )
    return _write_with_quarantine(
        lake, datasets.SETS, records, struct(*_cast_fields(SET_COLUMNS)), error_struct
    )


def ingest_owned_documents(files: DataFrame, lake: Lake) -> Table:
    """Write the nested documents of every ``sets.json`` with their source paths, and quarantine corrupt lines."""
    lines = json_lines(
        files.filter(paths.is_dataset_file(col("path"), [datasets.OWNED_PAGES]))
    )
    return _write_with_quarantine(
        lake,
        datasets.OWNED_PAGES,
        lines,
        from_json("line", OWNED_DOCUMENT_SCHEMA),
        struct("line"),
    )


def parse_typed_rows(
    records: DataFrame, column_types: Mapping[str, str], *passthrough_cols: str
) -> DataFrame:
    """Parse valid CSV records into string and integer columns, resolved by name from each file's header.

    A value is null if its column is missing, its field is empty or it cannot be cast to the target type.
    """
    return records.filter("is_good").select(
        "path", *passthrough_cols, *_cast_fields(column_types)
    )


def get_field_by_name(name: Column | str) -> Column:
    """Return the text of a record's first field with the given name, or null if it is missing or empty."""
    return nullif(
        get("fields", array_position("header", name).cast("int") - 1), lit("")
    )


def documents(lines: DataFrame, schema: str) -> DataFrame:
    """Parse valid JSON lines into the columns of ``schema``, keeping any passthrough columns."""
    parsed = lines.filter("is_good").withColumn("_document", from_json("line", schema))
    return parsed.select("*", "_document.*").drop("line", "is_good", "_document")


def get_corrupt_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("is_good")).select("path", "line")


def _cast_fields(column_types: Mapping[str, str]) -> list[Column]:
    return [
        (
            get_field_by_name(name)
            if data_type == "string"
            else parse_integer(get_field_by_name(name), data_type)
        ).alias(name)
        for name, data_type in column_types.items()
    ]


def _write_with_quarantine(
    lake: Lake,
    dataset: datasets.Dataset,
    records: DataFrame,
    value_struct: Column,
    error_struct: Column,
) -> Table:
    """Parse each record once, writing ``value_struct`` to the curated table or ``error_struct`` to quarantine."""
    curated_table = lake.curated(dataset)
    quarantine_table = lake.quarantine(str(dataset))
    is_valid = col("is_good")
    result_cols = when(is_valid, value_struct).alias("value"), when(
        ~is_valid, error_struct
    ).alias("fault")
    with cached(records.select("path", "is_good", *result_cols)) as parsed:
        valid_records = parsed.filter(is_valid).select("path", "value.*")
        rejected_records = parsed.filter(~is_valid).select("path", "fault.*")
        run_concurrently(
            lake.spark,
            [
                lambda: curated_table.replace(valid_records),
                lambda: quarantine_table.replace(rejected_records),
            ],
        )
    return curated_table
