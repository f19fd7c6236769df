"""Column expressions for landing paths of the form ``root/source/dataset/yyyy/mm/dd/file``."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    overlay,
    regexp_extract,
    split,
    translate,
    try_element_at,
    when,
)

from setlake.functions.values import parse_iso_date
from setlake.sources.datasets import INVENTORY_KEYWORD, SOURCE_FORMATS, Dataset

_DATE_PATH_PATTERN = r"\A(?:[^/]+/){3}([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+\z"


def segment(path: Column, index: int) -> Column:
    """Return the path segment at 1-based ``index`` (negative counts from the end), or null if out of range."""
    return try_element_at(split(path, "/"), lit(index))


def drop_date(path: Column) -> Column:
    """Extract the landing date; null unless the path has seven segments and a valid, zero-padded date."""
    return parse_iso_date(
        translate(regexp_extract(path, _DATE_PATH_PATTERN, 1), "/", "-")
    )


def is_dataset_file(path: Column, datasets: Iterable[Dataset]) -> Column:
    """Check whether a seven-segment path matches the file of one of ``datasets``, ignoring the date."""
    patterns = (
        rf"{re.escape(str(dataset))}(?:/[^/]*){{3}}/{re.escape(dataset.file_name)}"
        for dataset in datasets
    )
    return path.rlike(rf"\A[^/]*/(?:{'|'.join(patterns)})\z")


def expected_file_name(source: Column, dataset: Column) -> Column:
    """Compute ``Dataset.file_name`` from source and dataset name columns."""
    prefix_length = len(INVENTORY_KEYWORD)
    stem = when(
        dataset.contains(INVENTORY_KEYWORD),
        overlay(dataset, lit("_"), prefix_length + 1, 0),
    )
    extension = coalesce(
        *(
            when(source == name, file_format)
            for name, file_format in SOURCE_FORMATS.items()
        )
    )
    return concat(lower(stem.otherwise(dataset)), lit("."), extension)


def landing_path(
    root: Column,
    source: Column,
    dataset: Column,
    landing_date: Column,
    file_name: Column,
) -> Column:
    return concat_ws(
        "/",
        root,
        source,
        dataset,
        translate(landing_date.cast("string"), "-", "/"),
        file_name,
    )
