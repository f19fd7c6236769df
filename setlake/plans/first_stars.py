"""Run the full loads of many landing zones in one job, quarantining malformed records instead of failing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    format_string,
    size,
    substring_index,
    when,
)

from setlake.functions import csv_text
from setlake.landing import ingest
from setlake.landing.manifest import get_daily_inputs
from setlake.landing.records import csv_records, filter_files_by_suffix, json_lines
from setlake.operators.joins import skew_join
from setlake.operators.materialize import materialized
from setlake.operators.merge import union_by_name
from setlake.session import run_concurrently
from setlake.sources import datasets
from setlake.sources.lake import Lake
from setlake.sources.table import Table
from setlake.star import dimensions, model, pages

QUARANTINE = "Quarantine"
AUDIT_TABLE = "FilesByRoot"
REPORT_TABLE = "FirstDayByRoot"


def load_first_stars(files: DataFrame, lake: Lake) -> dict[str, Table]:
    """Build each root's star schema from its first day with all four inputs; return the star and quarantine tables.

    Every returned table has a ``root`` column. Malformed records are quarantined with their ``path`` and a
    ``reason``. One audit table counts the valid and quarantined records in each file read, and another
    records each root's ``drop_date``, which is null if it has no complete day. Each file is parsed once.
    """
    inputs = get_daily_inputs(files)
    report = lake.audit(REPORT_TABLE)
    report.replace(_find_first_complete_days(files, inputs))
    first_day_inputs = skew_join(
        inputs, report.read(), ["root", "drop_date"], "left_semi"
    )
    with materialized(_records(first_day_inputs)) as records:
        _replace_tables(lake, _build_curated_and_audit_tables(records, lake))

    sets, themes, profiles, owned_pages = (
        lake.curated(dataset).read() for dataset in datasets.DAILY_INPUTS
    )
    star = {
        model.SETS: dimensions.sets_dimension(sets, themes, scope=["root"]),
        model.PROFILE: profiles.select("root", "user_id"),
        model.OWNED_SETS: pages.explode_set_numbers(owned_pages, "root"),
    }
    tables = {name: lake.cleansed(f"{name}ByRoot") for name in star}
    calendar = {lake.cleansed(model.DATE): dimensions.date_dimension(lake.spark)}
    _replace_tables(lake, calendar | {tables[name]: df for name, df in star.items()})
    return tables | {QUARANTINE: lake.quarantine("RecordsByRoot")}


def _find_first_complete_days(files: DataFrame, inputs: DataFrame) -> DataFrame:
    input_counts = inputs.groupBy("root", "drop_date").agg(
        count_distinct("input").alias("n_inputs")
    )
    roots = files.filter(col("path").contains("/")).select(
        substring_index("path", "/", 1).alias("root")
    )
    candidates = union_by_name(
        [input_counts.filter(col("n_inputs") == len(datasets.DAILY_INPUTS)), roots]
    )
    return candidates.groupBy("root").agg(F.min("drop_date").alias("drop_date"))


def _records(files: DataFrame) -> DataFrame:
    json_files = filter_files_by_suffix(files, ".json").withColumn(
        "content", csv_text.strip_bom(col("content"))
    )
    return union_by_name(
        [
            csv_records(filter_files_by_suffix(files, ".csv"), "root", "input"),
            json_lines(json_files, "root", "input"),
        ]
    )


def _build_curated_and_audit_tables(
    records: DataFrame, lake: Lake
) -> dict[Table, DataFrame]:
    def get_records(dataset: datasets.Dataset) -> DataFrame:
        return records.filter(col("input") == str(dataset))

    def parse_documents(dataset: datasets.Dataset, schema: str) -> DataFrame:
        return ingest.documents(
            get_records(dataset).select("path", "root", "line", "is_good"), schema
        )

    return {
        lake.curated(datasets.SETS): ingest.parse_typed_rows(
            get_records(datasets.SETS), ingest.SET_COLUMNS, "root"
        ),
        lake.curated(datasets.THEMES): ingest.parse_typed_rows(
            get_records(datasets.THEMES), ingest.THEME_COLUMNS, "root"
        ),
        lake.curated(datasets.OWNER_PROFILE): parse_documents(
            datasets.OWNER_PROFILE, ingest.PROFILE_DOCUMENT_SCHEMA
        ),
        lake.curated(datasets.OWNED_PAGES): parse_documents(
            datasets.OWNED_PAGES, ingest.OWNED_DOCUMENT_SCHEMA
        ),
        lake.quarantine("RecordsByRoot"): records.filter("NOT is_good").select(
            "root",
            "path",
            coalesce("record", "line").alias("record"),
            _quarantine_reason().alias("reason"),
        ),
        lake.audit(AUDIT_TABLE): records.groupBy("root", "path").agg(
            count_if("is_good").alias("n_good"),
            count_if(~col("is_good")).alias("n_quarantined"),
        ),
    }


def _quarantine_reason() -> Column:
    field_count_error = format_string(
        "%d fields instead of %d", size("fields"), size("header")
    )
    return when(col("line").isNull(), field_count_error).otherwise(
        "not one JSON object"
    )


def _replace_tables(lake: Lake, dfs_by_table: dict[Table, DataFrame]) -> None:
    run_concurrently(
        lake.spark, [partial(table.replace, df) for table, df in dfs_by_table.items()]
    )
