"""Per-file schema inference for landing files. Spark's readers infer a single schema across all files."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_and,
    coalesce,
    col,
    count,
    posexplode,
    when,
)

from setlake.functions.text_types import mask_of, narrowest, text_mask
from setlake.landing.records import csv_records, filter_files_by_suffix, json_lines

# Spark types compatible with each kind of JSON value.
JSON_COMPATIBLE_TYPES = {
    "object": ["struct"],
    "list": ["array"],
    "boolean": ["boolean"],
    "whole": ["bigint", "double"],
    "number": ["double"],
    "text": [],
}


def infer_csv_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the values for each column of each CSV file."""
    records = csv_records(filter_files_by_suffix(files, ".csv"))
    # Keep header rows, with no values, so that columns without any data are still reported.
    cells = records.filter(~col("is_good").eqNullSafe(False)).select(
        "path",
        posexplode(
            arrays_zip("header", when(col("is_good"), col("fields")).otherwise(array()))
        ),
    )
    cells = cells.select("path", (col("pos") + 1).alias("position"), "col.*").toDF(
        "path", "position", "column_name", "text"
    )
    type_masks = cells.withColumn("mask", text_mask(col("text")))
    return type_masks.groupBy("path", "position", "column_name").agg(
        narrowest(bit_and("mask")).alias("inferred_type"),
        count("mask").alias("n_values"),
    )


def infer_json_field_types(files: DataFrame) -> DataFrame:
    """Infer the type and count the non-null values for each field path of each JSON file.

    Field paths use dot notation, with ``[]`` denoting array elements.
    """
    documents = (
        json_lines(filter_files_by_suffix(files, ".json"))
        .filter("is_good")
        .select("path", "line")
    )
    type_mask = coalesce(
        *(
            when(col("kind") == kind, mask_of(data_types))
            for kind, data_types in JSON_COMPATIBLE_TYPES.items()
        )
    )
    return (
        _count_json_value_kinds(documents)
        .groupBy("path", "field_path")
        .agg(
            narrowest(bit_and(type_mask)).alias("inferred_type"),
            F.sum(when(col("kind").isNotNull(), col("n")).otherwise(0)).alias(
                "n_values"
            ),
        )
    )


def _count_json_value_kinds(documents: DataFrame) -> DataFrame:
    """Count JSON values by file, ``field_path`` and ``kind`` (null when there is no value).

    No built-in function traverses arbitrarily nested JSON, so documents are processed in Python, one
    Arrow batch at a time. The UDF is self-contained, so executors do not need this package installed.
    """
    kind_by_type = {
        dict: "object",
        list: "list",
        bool: "boolean",
        int: "whole",
        float: "number",
        str: "text",
    }

    def classify_integer(digits: str) -> int | float:
        """Return a placeholder int, or a float if the value overflows 64 bits. Only the type is used."""
        fits_int64 = len(digits) < 19 or (
            len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        )
        return 0 if fits_int64 else 0.0

    def walk_fields(objects: list[dict]) -> Iterator[tuple[str, str | None, int]]:
        """Yield (field path, kind, count). Batching values by path is much faster than visiting them individually."""
        stack = [(None, objects)]
        while stack:
            field_path, values = stack.pop()
            type_counts = Counter(map(type, values))
            if field_path is not None:
                yield from (
                    (field_path, kind_by_type.get(value_type), n)
                    for value_type, n in type_counts.items()
                )
            if dict in type_counts:
                values_by_field = defaultdict(list)
                for name, field_value in chain.from_iterable(
                    value.items() for value in values if type(value) is dict
                ):
                    values_by_field[name].append(field_value)
                prefix = "" if field_path is None else f"{field_path}."
                stack.extend(
                    (prefix + name, field_values)
                    for name, field_values in values_by_field.items()
                )
            if list in type_counts:
                elements = list(
                    chain.from_iterable(
                        value for value in values if type(value) is list
                    )
                )
                stack.append((f"{field_path}[]", elements or [None]))

    def count_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse_json = json.JSONDecoder(parse_int=classify_integer).decode
        for batch in batches:
            lines = zip(batch["path"].to_pylist(), batch["line"].to_pylist())
            count_rows = [
                # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
                (path, field_path.encode(errors="replace"), kind, n)
                for path, file_lines in groupby(lines, itemgetter(0))
                for field_path, kind, n in walk_fields(
                    [parse_json(line) for _, line in file_lines]
                )
            ]
            if count_rows:
                *string_columns, counts = zip(*count_rows)
                columns = [
                    *(pa.array(column, pa.string()) for column in string_columns),
                    pa.array(counts),
                ]
                yield pa.record_batch(columns, ["path", "field_path", "kind", "n"])

    return documents.mapInArrow(
        count_kinds, "path string, field_path string, kind string, n bigint"
    )
