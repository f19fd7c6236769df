"""Curated tables with schema evolution (new columns and type widening) for CSV datasets with no declared schema."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from setlake.functions.text_types import narrowest, text_mask
from setlake.landing.ingest import get_field_by_name
from setlake.landing.manifest import get_dated_files
from setlake.landing.records import csv_records, filter_files_by_suffix
from setlake.operators.joins import anti_join
from setlake.operators.merge import union_by_name
from setlake.session import create_empty_df, run_concurrently
from setlake.sources.datasets import CATALOG, Dataset
from setlake.sources.lake import Lake
from setlake.sources.table import Table

LINEAGE_COLUMNS = ["root", "drop_date"]
SUMMARY_SCHEMA = "dataset string, column_name string, column_type string, first_date date, n_rows bigint, n_values bigint"


class EvolvingTables:
    """Maintains one table per dataset in the lake's ``history`` layer, covering all roots and dates.

    Raw field text is also stored, so leading zeros can be restored when a numeric column widens to string.
    Loads append to a table unless a type has widened, in which case the table is rebuilt from the raw text.
    Loading files in any order therefore matches loading them all at once, and an interrupted load can be retried.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self._records = lake.state("CsvRecords")
        self._columns = lake.state("CsvColumns")
        self.quarantine = lake.quarantine("CsvRecords")

    def load(self, files: DataFrame) -> None:
        """Ingest dated CSV files from the catalog source, skipping paths that were already loaded."""
        new_files = get_dated_files(filter_files_by_suffix(files, ".csv")).filter(
            col("source") == CATALOG
        )
        if self._records.exists():
            new_files = anti_join(new_files, self._records.read(), ["path"])
        if not (self._records.exists() and new_files.isEmpty()):
            records = csv_records(new_files, "dataset", *LINEAGE_COLUMNS)
            records = records.withColumn("record", when(~col("is_good"), col("record")))
            self._records.append(
                records.sortWithinPartitions("dataset"),
                f"load-{len(self._records.segments()):06d}",
            )

        for load_id in self._records.segments():
            if load_id not in self._columns.segments():
                records = self._of_loads([load_id])
                self.quarantine.append(
                    records.filter("NOT is_good").select("path", "record"), load_id
                )
                self._columns.append(_profile_columns(records), load_id)
        run_concurrently(
            self.lake.spark,
            [partial(self._update, *layout) for layout in self._layouts().items()],
        )

    def summary(self) -> DataFrame:
        """Summarize each dataset's columns, with data types and non-null counts read from the stored tables."""

        def summarize_table(table: Table, columns: dict[str, Row]) -> DataFrame:
            dtypes = dict(table.read().dtypes)
            column_stats = (
                struct(
                    *map(
                        lit,
                        (
                            column.dataset,
                            column.column_name,
                            dtypes[name],
                            column.first_date,
                        ),
                    ),
                    *(count(count_col) for count_col in ("*", name)),
                )
                for name, column in columns.items()
            )
            return (
                table.read()
                .agg(array(*column_stats).alias("columns"))
                .select(inline("columns"))
            )

        empty_df = create_empty_df(self.lake.spark, SUMMARY_SCHEMA)
        return union_by_name(
            [
                empty_df,
                *(
                    summarize_table(*layout).toDF(*empty_df.columns)
                    for layout in self._layouts().items()
                ),
            ]
        )

    def _layouts(self) -> dict[Table, dict[str, Row]]:
        """Return each table's column metadata, keyed by sanitized name. Only this metadata is collected to the driver."""
        grouped = self._columns.read().groupBy("dataset", "column_name")
        metadata = grouped.agg(
            narrowest(bit_and("mask")).alias("type"),
            F.min("first_date").alias("first_date"),
        )
        by_dataset = {
            dataset: list(rows)
            for dataset, rows in groupby(
                sorted(metadata.collect()), attrgetter("dataset")
            )
        }
        return {
            self.lake.curated_history(Dataset(CATALOG, table_name)): dict(
                zip(
                    _sanitize_column_names(
                        [row.column_name for row in rows], LINEAGE_COLUMNS
                    ),
                    rows,
                )
            )
            for table_name, rows in zip(
                _sanitize_column_names(list(by_dataset)), by_dataset.values()
            )
        }

    def _update(self, table: Table, columns: dict[str, Row]) -> None:
        """Append pending loads, or rebuild the table if it is missing or its schema is incompatible.

        Each segment is named after the last load it includes.
        """
        load_ids = self._records.segments()
        target_types = {name: column.type for name, column in columns.items()}
        if (
            not table.exists()
            or not dict(table.read().drop(*LINEAGE_COLUMNS).dtypes).items()
            <= target_types.items()
        ):
            table.replace(self._typed(load_ids, columns), load_ids[-1], new_schema=True)
        elif pending_load_ids := [
            load_id for load_id in load_ids if load_id > max(table.segments())
        ]:
            table.add_columns(
                ", ".join(
                    f"`{name}` {data_type}" for name, data_type in target_types.items()
                )
            )
            table.append(self._typed(pending_load_ids, columns), load_ids[-1])

    def _typed(self, load_ids: Sequence[str], columns: dict[str, Row]) -> DataFrame:
        (dataset,) = {column.dataset for column in columns.values()}
        typed_cols = (
            get_field_by_name(column.column_name).cast(column.type).alias(name)
            for name, column in columns.items()
        )
        return (
            self._of_loads(load_ids)
            .filter((col("dataset") == dataset) & col("is_good"))
            .select(*LINEAGE_COLUMNS, *typed_cols)
        )

    def _of_loads(self, load_ids: Sequence[str]) -> DataFrame:
        return self._records.read_segments(
            load_ids, self._records.read().schema.toDDL()
        )


def _profile_columns(records: DataFrame) -> DataFrame:
    """Return the first-seen date and the bitmask of compatible types for each header column in each dataset."""
    exploded = records.select(
        "dataset",
        "drop_date",
        "is_good",
        "header",
        "fields",
        explode(array_distinct("header")),
    )
    type_mask = when(col("is_good"), text_mask(col("text")))
    cells = exploded.withColumn("text", get_field_by_name(col("col")))
    return cells.groupBy("dataset", col("col").alias("column_name")).agg(
        bit_and(type_mask).alias("mask"), F.min("drop_date").alias("first_date")
    )


def _sanitize_column_names(
    names: Sequence[str], reserved: Collection[str] = ()
) -> list[str]:
    """Return unique, catalog-safe names. Invalid names and case-insensitive collisions get a hash suffix."""
    name_counts = Counter(name.lower() for name in [*names, *reserved])

    def sanitize(name: str) -> str:
        if name_counts[name.lower()] == 1 and re.fullmatch(
            r"[A-Za-z]\w{0,99}", name, re.ASCII
        ):
            return name
        return f"x_{re.sub('[^A-Za-z0-9]', '_', name)[:60]}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"

    return list(map(sanitize, names))
