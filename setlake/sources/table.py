"""File-based catalog tables with safe overwrites, appends and partial rewrites."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StructType

from setlake.errors import (
    AlreadyExistsError,
    InvalidInputError,
    MissingInputError,
    IncompleteWriteError,
    WriteConflictError,
)
from setlake.session import create_empty_df
from setlake.sources.catalog import CatalogEntry
from setlake.sources.storage import OwnedFolder, StoragePath

# In a partitioned table, each write to a partition gets its own subdirectory, identified by this column.
WRITE_ID = "write_id"


class Table:
    """An external table ``database.table`` stored at ``<location>/<version>/<segment>/``.

    Vanilla Spark cannot update a Parquet table, truncate an external table or overwrite a table that the
    query reads. Each write therefore goes to a hidden staging directory that is renamed on completion,
    and an overwrite then updates the catalog with ``ALTER TABLE ... SET LOCATION``. A *segment* is a
    named subset of the data, such as the rows added by one load. Replaced files are retained.
    Only one writer is supported at a time: a write fails if another commits while it is in progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: StoragePath | str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.name = name
        self.location = StoragePath(spark, location).qualified()
        self.file_format = file_format
        self._own_versions: dict[str, OwnedFolder] = {}
        self._pending = self.location / "_pending"
        self._segments_changed = self.location / "_segments_changed"
        self._entry = CatalogEntry(spark, name, str(self.location), file_format)
        self._registered_revision: str | None = None
        self._partitioned_by: list[str] = []
        self._registering = threading.Lock()

    def versions(self) -> list[str]:
        """List the directory names of all committed versions, oldest first. Only the latest is read."""
        return [
            name for name in self.location.folders() if re.fullmatch(r"v\d{8}", name)
        ]

    def exists(self) -> bool:
        return bool(self.versions())

    def segments(self) -> list[str]:
        """List the segments in the current version."""
        versions = self.versions()
        return (self.location / versions[-1]).folders() if versions else []

    def entries(self, segments: Iterable[str]) -> list[str]:
        """List the files and directories in ``segments``, each as ``<segment>/<name>``."""
        paths = {name: self._contents() / name for name in segments}
        return [
            f"{name}/{entry}"
            for name, path in paths.items()
            for entry in path.files() + path.folders()
        ]

    def leftovers(self) -> list[StoragePath]:
        """List directories that the current version does not use. They can be deleted while no job uses the table."""
        paths = (
            self.location / name
            for name in [*self.versions()[:-1], "_retired", "_staged"]
        )
        return [path for path in paths if path.folders()]

    def remove_own_leftovers(self) -> None:
        """Delete superseded versions written by this instance. Versions from other runs are retained."""
        for name in self.versions()[:-1]:
            if name in self._own_versions:
                self._own_versions.pop(name).remove()

    def revision(self) -> str:
        """Return a revision token that changes with every write."""
        if not (versions := self.versions()):
            return "absent"
        n_segments = len((self.location / versions[-1]).folders())
        return f"{versions[-1]}.{n_segments}.{self._segments_changed.modified_at()}"

    def read(self) -> DataFrame:
        """Read the table through the catalog, registering it first if its entry is missing or stale."""
        if self._pending.exists():
            raise IncompleteWriteError(
                f"table {self.name} is being rewritten, or the job that did so must be restarted"
            )
        if self.revision() != self._registered_revision:
            self._register()
        return (
            self.spark.table(self.name).drop(WRITE_ID)
            if self._partitioned_by
            else self.spark.table(self.name)
        )

    def read_with_places(self, files: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only ``files``, adding the columns ``segment`` and ``file`` (``<segment>/<name>``)."""
        df = (
            self.read()
            if files is None
            else self.read_segments(files, self.read().schema.toDDL())
        )
        relative_path = substring_index("_metadata.file_path", "/", -2)
        return df.withColumns(
            {"segment": substring_index(relative_path, "/", 1), "file": relative_path}
        )

    def read_without(self, segments: Collection[str]) -> DataFrame:
        """Read the table, excluding ``segments``."""
        df, all_segments = self.read(), self.segments()
        remaining_segments = [name for name in all_segments if name not in segments]
        return (
            df
            if remaining_segments == all_segments
            else self.read_segments(remaining_segments, df.schema.toDDL())
        )

    def read_segments(self, segments: Iterable[str], schema: str) -> DataFrame:
        """Read ``segments`` without listing the table's other files. Missing segments are skipped."""
        version_dir = self._contents()
        paths = [
            str(path)
            for path in (version_dir / name for name in segments)
            if path.exists()
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.load(
            paths, self.file_format, schema, recursiveFileLookup=True
        )

    def declare(self, schema: StructType, partition_column: str) -> None:
        """Create the table if it does not exist, partitioned by its last column. Segments are ``<column>=<value>``."""
        self._entry.check_is_ours()
        if not self.exists():
            (self.location / _next_version([])).make_folder()
        self._partitioned_by = [partition_column, WRITE_ID]
        self._register(
            StructType([*schema.toNullable().fields]).add(WRITE_ID, "string")
        )

    def create(self, df: DataFrame, segment: str = "snapshot") -> None:
        """Create the table from ``df``, like ``CREATE TABLE ... AS SELECT``. Raise if it already exists."""
        if self.exists():
            raise AlreadyExistsError(f"table {self.name} exists at {self.location}")
        self.replace(df, segment)

    def replace(
        self,
        df: DataFrame,
        segment: str | None = "snapshot",
        *,
        new_schema: bool = False,
        before_switch: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the table with ``df``, creating it if needed. ``df`` may be derived from the table.

        Readers see either the old or the new version, and running queries keep access to their files.
        Columns are matched by name, unless ``new_schema`` allows ``df`` to overwrite the schema. If
        ``segment`` is None, each row's segment is taken from an extra ``segment`` column.
        ``before_switch`` runs after staging and before the commit; if it raises, the table is unchanged.
        """
        versions = self.versions()
        if not versions:
            self._entry.check_is_ours()
        elif not new_schema:
            df = self._in_table_order(df, with_segment=segment is None)
        staging_dir = self._staging_folder()
        with self._sole_writer():
            if segment:
                df.write.save(str(staging_dir / segment), self.file_format)
            else:
                df.write.save(str(staging_dir), self.file_format, partitionBy="segment")
                self._keep_schema(staging_dir, df)
                for name, segment_dir in _staged_segments(staging_dir).items():
                    segment_dir.move_to(staging_dir / name)
            if before_switch:
                before_switch()
        version = _next_version(versions)
        self._own_versions[version] = OwnedFolder(staging_dir, self.location / version)
        self._partitioned_by = []
        self._register((df if segment else df.drop("segment")).schema)

    def append(self, df: DataFrame, segment: str) -> None:
        """Append ``df`` by column name, creating the table if needed. This is a no-op if ``segment`` already exists."""
        if not self.exists():
            self.replace(df, segment)
        elif not (target := self._contents() / segment).exists():
            staging_dir = self._staging_folder()
            with self._sole_writer():
                self._in_table_order(df).write.save(str(staging_dir), self.file_format)
            staging_dir.move_to(target)
            self._register()

    def put_segment(self, df: DataFrame, segment: str) -> None:
        """Write ``df`` like ``append``, but overwrite ``segment`` if it already exists."""
        self.recover()
        if segment in self.segments():
            self.exchange(
                self.entries([segment]), df.withColumn("segment", lit(segment))
            )
        else:
            self.append(df, segment)

    def add_columns(self, columns_ddl: str) -> None:
        """Add the columns in ``columns_ddl`` that the table lacks. Existing rows are kept and read them as null."""
        existing_names = self.read().columns
        new_cols = StructType(
            [
                field
                for field in StructType.fromDDL(columns_ddl)
                if field.name not in existing_names
            ]
        )
        if new_cols.fields:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({new_cols.toDDL()})")
        # Persist the evolved schema in an empty file for any catalog that registers the table later.
        empty_df = self.read().limit(0)
        self.append(empty_df, f"columns-{len(empty_df.columns)}")

    def extend_segments(self, df: DataFrame, write_id: str) -> None:
        """Append each row to the segment given by its extra ``segment`` column.

        Writes are idempotent per segment and ``write_id``, so a retry adds only what is still missing.
        """
        staging_dir = self._stage_segments(df)
        version_dir = self._contents()
        for name, segment_dir in _staged_segments(staging_dir).items():
            if not (target := version_dir / name / write_id).exists():
                segment_dir.move_to(target)
        self._announce_segments()

    def overwrite_segments(self, df: DataFrame) -> None:
        """Overwrite the segments present in ``df``, like dynamic partition overwrite. Commits as ``exchange`` does."""
        staging_dir = self._stage_segments(df)
        self._commit(
            staging_dir,
            self.entries(
                {name.partition("/")[0] for name in _staged_segments(staging_dir)}
            ),
        )

    def exchange(self, entries: Iterable[str], df: DataFrame) -> None:
        """Replace ``entries`` with ``df``, which may be derived from them, writing each row to its ``segment``.

        An interrupted commit loses no data: ``recover`` completes it, and reads fail until then.
        Any query that is reading the replaced entries must be rerun.
        """
        df = self._in_table_order(df, with_segment=True)
        staging_dir = self._stage_segments(df)
        self._keep_schema(staging_dir, df)
        self._commit(staging_dir, entries)

    def recover(self) -> None:
        """Complete a pending ``exchange`` whose files are fully staged. Only the table's writer may call this."""
        if not self._pending.exists():
            return
        version_dir = self._contents()
        retired_dir = self.location / "_retired" / uuid.uuid4().hex
        for entry in (self._pending / "_outgoing").read_text().splitlines():
            if (version_dir / entry).exists():
                (version_dir / entry).move_to(retired_dir / entry)
        for name, segment_dir in _staged_segments(self._pending).items():
            for file_name in segment_dir.files():
                (segment_dir / file_name).move_to(version_dir / name / file_name)
        self._announce_segments()
        self._pending.move_to(retired_dir / "_pending")

    def _commit(
        self, staging_dir: StoragePath, replaced_entries: Iterable[str]
    ) -> None:
        (staging_dir / "_outgoing").write_text("\n".join(replaced_entries))
        staging_dir.move_to(self._pending)
        self.recover()

    def _contents(self) -> StoragePath:
        versions = self.versions()
        if not versions:
            raise MissingInputError(
                f"table {self.name} has not been stored at {self.location}"
            )
        return self.location / versions[-1]

    @contextmanager
    def _sole_writer(self) -> Iterator[None]:
        """Raise on a concurrent write, so that rows derived from stale data are not committed."""
        initial_revision = self.revision()
        yield
        if self.revision() != initial_revision:
            raise WriteConflictError(
                f"another job wrote to {self.name} meanwhile: run this one again"
            )

    def _staging_folder(self) -> StoragePath:
        return self.location / "_staged" / uuid.uuid4().hex

    def _stage_segments(self, df: DataFrame) -> StoragePath:
        staging_dir = self._staging_folder()
        with self._sole_writer():
            # Rebalancing gives a small segment one file and spreads a large one over many tasks.
            df.hint("rebalance", "segment").write.save(
                str(staging_dir), self.file_format, partitionBy="segment"
            )
        return staging_dir

    def _keep_schema(self, staging_dir: StoragePath, df: DataFrame) -> None:
        """Write an empty file if no segments were staged, so the schema survives the removal of all other files."""
        if not staging_dir.folders():
            df.drop("segment").limit(0).write.save(
                str(staging_dir / "segment=snapshot"), self.file_format
            )

    def _announce_segments(self) -> None:
        self._segments_changed.touch()
        self._register()

    def _in_table_order(self, df: DataFrame, with_segment: bool = False) -> DataFrame:
        schema = StructType([*self.read().schema.fields])
        if with_segment:
            schema.add("segment", "string")
        if sorted(df.columns) != sorted(schema.names):
            raise InvalidInputError(
                f"table {self.name} has columns {schema.names}, not {df.columns}"
            )
        return df.to(schema)

    def _register(self, schema: StructType | None = None) -> None:
        """Sync the catalog entry under a lock, since concurrent jobs may each register the table on first read."""
        with self._registering:
            revision = self.revision()
            if schema is None and self._registered_revision is None:
                partition_column, is_partitioned, _ = min(
                    self.segments(), default=""
                ).partition("=")
                self._partitioned_by = (
                    [partition_column, WRITE_ID] if is_partitioned else []
                )
            self._entry.point_at(str(self._contents()), schema, self._partitioned_by)
            self._registered_revision = revision


def _next_version(versions: list[str]) -> str:
    return f"v{int(versions[-1][1:]) + 1 if versions else 1:08d}"


def _staged_segments(staging_dir: StoragePath) -> dict[str, StoragePath]:
    return {
        unquote(name.removeprefix("segment=")): staging_dir / name
        for name in staging_dir.folders()
    }
