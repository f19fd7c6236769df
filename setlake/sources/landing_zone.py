"""A landing zone: raw CSV and JSON files under ``source/dataset/yyyy/mm/dd``."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    translate,
    try_validate_utf8,
)

from setlake.errors import MissingInputError
from setlake.sources import raw_files
from setlake.sources.datasets import ONE_OWNER_DATASETS, SOURCES, Dataset, Source
from setlake.sources.storage import StoragePath

MICROSECOND_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# RFC 4180: quotes inside a field are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Streaming reads and ``list_files`` load a whole file in one task, so ``land`` keeps its part files small.
ROWS_PER_PART = 100_000

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class LandingZone:
    """Discovers, reads and writes landing zone files. A daily file may also be a directory of part files.

    Datasets are discovered from the directories of ``sources``; ``known_datasets`` supplies their schemas.
    Reads preserve undeclared columns and fields. For JSON this takes an extra pass over the file,
    which ``only_declared`` skips for feeds that are known to have no extra fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: StoragePath | str,
        known_datasets: Sequence[Dataset] = ONE_OWNER_DATASETS,
        only_declared: bool = False,
        sources: Sequence[Source] = SOURCES,
    ):
        self.spark = spark
        self.folder = StoragePath(spark, folder).qualified()
        self._known = {str(dataset): dataset for dataset in known_datasets}
        self._only_declared = only_declared
        self._sources = {source.name: source for source in sources}

    def datasets(self) -> list[Dataset]:
        """List every dataset with a directory. Datasets unknown to both the zone and their source have no schema."""
        return [
            source.delivering(
                self._known.get(f"{source.name}/{name}", Dataset(source.name, name))
            )
            for source in self._sources.values()
            for name in (self.folder / source.name).folders()
        ]

    def file(self, dataset: Dataset, day: date) -> StoragePath:
        return self.folder / self._as_delivered(dataset).path_on(day)

    def missing(self, datasets: Iterable[Dataset], day: date) -> list[Dataset]:
        return [dataset for dataset in datasets if not self.file(dataset, day).exists()]

    def require(self, datasets: Iterable[Dataset], day: date) -> None:
        """Raise an error listing the missing files if any of ``datasets`` has not landed for ``day``."""
        if missing_paths := [
            self._as_delivered(dataset).path_on(day)
            for dataset in self.missing(datasets, day)
        ]:
            raise MissingInputError(f"{self.folder} lacks {', '.join(missing_paths)}")

    def delivery(self, datasets: Iterable[Dataset], *days: date) -> str:
        """Return a fingerprint that changes whenever a file for one of ``days`` is redelivered."""
        file_stats = [
            self.file(dataset, day).stamp() for dataset in datasets for day in days
        ]
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()[:16]

    def read(self, dataset: Dataset, day: date, checked: bool = False) -> DataFrame:
        """Read one day's rows in parallel, regardless of the file layout.

        A malformed record fails the job instead of being parsed as nulls. With ``checked``, it is
        reported in the ``raw_files.MALFORMED`` column instead.
        """
        dataset, path = self._as_delivered(dataset), str(self.file(dataset, day))
        if dataset.file_format == "json":
            return raw_files.read_json(
                self.spark, dataset, path, self._only_declared, checked
            )
        return raw_files.read_csv(self.spark, dataset, path, checked)

    def stream(self, dataset: Dataset, files_per_batch: int | None = None) -> DataFrame:
        """Stream rows for all days as files arrive. ``files_per_batch`` splits a backlog into micro-batches.

        JSON rows contain only the declared fields. A missing or null ``drop_date`` defaults to the
        date in the file's path.
        """
        dataset = self._as_delivered(dataset)
        path = f"{self.folder}/{dataset}/*/*/*/{dataset.file_name}"
        df = raw_files.stream(
            self.spark, dataset, path, _batch_limit_options(files_per_batch)
        )
        date_path = regexp_extract(
            raw_files.PATH, r".*/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1
        )
        drop_date = translate(date_path, "/", "-").try_cast("date")
        drop_date = (
            coalesce("drop_date", drop_date) if "drop_date" in df.columns else drop_date
        )
        return df.withColumn("drop_date", drop_date).drop(raw_files.PATH)

    def land(
        self,
        dataset: Dataset,
        day: date | Column,
        df: DataFrame,
        overwrite: bool = False,
    ) -> None:
        """Write ``df`` atomically as the file for ``day``. An empty DataFrame produces no file.

        If ``day`` is a column, the files for all its dates are written in a single pass. Replacing an
        existing file requires ``overwrite``, and the old file is retained in a hidden directory.
        """
        dataset = self._as_delivered(dataset)
        staging_dir = self.folder / str(dataset) / f"_staged-{uuid.uuid4().hex}"
        options = (
            CSV_DIALECT
            if dataset.file_format == "csv"
            else {"pretty": dataset.multi_line}
        )
        df.withColumn("landing_day", lit(day)).write.partitionBy("landing_day").save(
            str(staging_dir),
            dataset.file_format,
            maxRecordsPerFile=ROWS_PER_PART,
            **options,
            **MICROSECOND_TIMESTAMPS,
        )
        for partition in staging_dir.folders():
            target = self.file(
                dataset, date.fromisoformat(partition.removeprefix("landing_day="))
            )
            if overwrite and target.exists():
                target.move_to(staging_dir / "corrected" / partition)
            (staging_dir / partition).move_to(target)

    def _as_delivered(self, dataset: Dataset) -> Dataset:
        source = self._sources.get(dataset.source)
        return source.delivering(dataset) if source else dataset


def list_files(
    spark: SparkSession,
    folder: StoragePath | str,
    as_stream: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """List all files under a directory of zones as ``path`` (relative), ``size_bytes``, ``modified_at``, ``content``.

    All part files of a daily file report that file's path. Executors list large directory trees in
    parallel. A file is opened only if ``content`` is used, and ``content`` is null if it is not valid UTF-8.
    Spark skips names that start with an underscore or a dot.
    """
    root = StoragePath(spark, folder).qualified()
    reader = (
        spark.readStream.options(**_batch_limit_options(files_per_batch))
        if as_stream
        else spark.read
    )
    files_df = reader.load(
        str(root), "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    relative_path = substr("path", lit(len(f"{root}/") + 1))
    return files_df.select(
        regexp_replace(
            relative_path, r"\A((?:[^/]+/){6}[^/]+\.(?:csv|json))/[^/]+\z", "$1"
        ).alias("path"),
        col("length").alias("size_bytes"),
        col("modificationTime").alias("modified_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    )


def _batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
