"""Landing zone checks and ingestion queries over the ``landing_files`` table of an archive folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from setlake.functions import paths
from setlake.landing import drift, evolution, inference, ingest, manifest, records
from setlake.sources.archive import FIRST_DAY, Archive
from setlake.sources.lake import Lake
from setlake.star.pages import explode_results


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file by zone, dataset and day, flagging invalid paths and late arrivals.

    A path that does not follow the layout is never loaded, so use ``is_valid`` to find misplaced
    files. File contents are not read.
    """
    return manifest.build_file_manifest(_read_landing_files(spark, data_dir))


def dataset_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets in every zone with their expected file names.

    Loads derive a file's name from its folder. If ``n_named`` is far below ``n_files``, the feed
    uses a different name and its files are being skipped.
    """
    return manifest.discover_datasets(_read_landing_files(spark, data_dir))


def landing_for_date(
    spark: SparkSession, data_dir: str, load_date: date = FIRST_DAY
) -> DataFrame:
    """List each dataset's input file for a load date, with its size and arrival time if it has landed.

    This shows how much data the load will read and which files are still pending.
    """
    return manifest.get_files_to_load(_read_landing_files(spark, data_dir), load_date)


def landing_missing(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = date(2025, 1, 9),
) -> DataFrame:
    """List the files missing in a date range and whether each blocks a daily load.

    Every dataset is expected daily. A file under a slightly different path does not count, because a
    load would not find it either.
    """
    return manifest.find_missing_files(
        _read_landing_files(spark, data_dir), first_day, last_day
    )


def landing_unchanged_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files whose content is unchanged since the previous drop.

    An unchanged file does not need to be reloaded, and an old ``same_since`` indicates a stale
    feed.
    """
    return drift.detect_unchanged_files(_read_landing_files(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or reordered between consecutive CSV files.

    This surfaces schema drift before it breaks a load. A renamed column appears as one removal and
    one addition.
    """
    return drift.detect_header_drift(_read_landing_files(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and rejected records in every CSV and JSON file.

    Each file gets a status of ``ok``, ``partial``, ``rejected``, ``empty`` or ``unreadable``, so that it
    can be fixed before it fails a strict load.
    """
    return records.audit(_read_landing_files(spark, data_dir))


def ingest_sets_csv(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the set catalogs from all zones and days into one typed table.

    Fields are mapped to columns using each file's own header. Records with too few or too many fields
    are quarantined instead of failing the job.
    """
    return ingest.ingest_set_catalogs(
        _read_landing_files(spark, data_dir), lake or Lake.scratch(spark)
    ).read()


def ingest_owned_json(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest the owned-set documents from all zones and days into a nested table and return them flattened.

    The result has one row per array element. Lines that are not exactly one JSON object, such as error
    pages and truncated responses, are quarantined.
    """
    curated = ingest.ingest_owned_documents(
        _read_landing_files(spark, data_dir), lake or Lake.scratch(spark)
    )
    return explode_results(
        curated.read(),
        "path",
        set_num="set.set_num",
        set_name="set.name",
        quantity="quantity",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every CSV file.

    This is a starting point for declaring a new dataset, and shows the days on which non-numeric values
    turn a numeric column into a string.
    """
    return inference.infer_csv_column_types(_read_landing_files(spark, data_dir))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the nested schema of every JSON file.

    A day with only empty arrays or error documents has a different schema than usual, which would break
    any job that relies on schema inference.
    """
    return inference.infer_json_field_types(_read_landing_files(spark, data_dir))


def curated_schema_evolution(
    spark: SparkSession,
    data_dir: str,
    first_load_through: date = FIRST_DAY,
    lake: Lake | None = None,
) -> DataFrame:
    """Run an initial and an incremental load of the CSV files into typed tables, and summarize their schemas.

    No schema is declared. Later files may add columns or widen types, and the schema evolves without
    losing or rejecting data.
    """
    files = _read_landing_files(spark, data_dir)
    tables = evolution.EvolvingTables(lake or Lake.scratch(spark))
    tables.load(files.filter(paths.drop_date(files["path"]) <= first_load_through))
    tables.load(files)
    return tables.summary()


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Archive(spark, data_dir).table("landing_files")
