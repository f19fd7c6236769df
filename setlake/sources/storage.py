"""Paths on Hadoop-compatible file systems, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

from setlake.errors import AlreadyExistsError, MissingConfigError
from setlake.session import is_single_process


class StoragePath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(
        self, spark: SparkSession, path: object, beside: StoragePath | None = None
    ):
        """Reuse the file system of ``beside`` if given, since resolving one copies the whole Hadoop configuration."""
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._beside = path if isinstance(path, StoragePath) else beside

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{name}", beside=self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        if self._beside:
            return self._beside._file_system
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> StoragePath:
        """Return the fully qualified path, including its scheme."""
        return StoragePath(
            self.spark,
            self._file_system.makeQualified(self._path).toString(),
            beside=self,
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path does not exist."""
        return (
            self._file_system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else 0
        )

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and total size in bytes of the file or directory."""
        return (
            self.modified_at(),
            self._file_system.getContentSummary(self._path).getLength(),
        )

    def folders(self) -> list[str]:
        """Return the sorted names of immediate subdirectories, excluding those that Spark treats as hidden."""
        return self._names(of_folders=True)

    def files(self) -> list[str]:
        return self._names(of_folders=False)

    def _names(self, of_folders: bool) -> list[str]:
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        names = (
            status.getPath().getName()
            for status in statuses
            if status.isDirectory() == of_folders
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Write an empty marker file, creating parent directories as needed."""
        self._file_system.create(self._path).close()

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise AlreadyExistsError(f"{target} exists already")
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")


class OwnedFolder:
    """A handle to a directory created by this run, used to restrict deletion to the run's own output."""

    def __init__(self, staging_dir: StoragePath, target: StoragePath):
        """Move the newly written ``staging_dir`` to ``target``, which must not exist."""
        staging_dir.move_to(target)
        self._folder = target

    def remove(self) -> None:
        self._folder._file_system.delete(self._folder._path, True)


def scratch_folder(spark: SparkSession, below: str | None = None) -> StoragePath:
    """Create a directory that all executors can access and that is deleted when the application exits.

    By default it is created under ``spark.checkpoint.dir``, so its contents survive executor
    loss. That setting is optional only in a single-process session.
    """
    base_dir = (
        below
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_single_process(spark):
            raise MissingConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    scratch_dir = StoragePath(spark, base_dir) / f"setlake-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    scratch_dir._file_system.deleteOnExit(scratch_dir._path)
    return scratch_dir


@contextmanager
def temporary_folder(
    spark: SparkSession, below: str | None = None
) -> Iterator[StoragePath]:
    """Yield a new ``scratch_folder`` and delete it when the context exits."""
    temp_dir = scratch_folder(spark, below)
    try:
        yield temp_dir
    finally:
        temp_dir._file_system.delete(temp_dir._path, True)
        temp_dir._file_system.cancelDeleteOnExit(temp_dir._path)
