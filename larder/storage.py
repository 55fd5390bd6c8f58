"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Used for full tables, whose wide decimals are mostly padding that Spark's default codec compresses poorly.
HIGH_COMPRESSION_CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    If the setting is missing, a session on a single machine gets a temporary folder that lasts as long as the
    process. On a cluster that is an error, because every machine would see a different folder under that name.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _temporary_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="larder-", ignore_cleanup_errors=True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Best for results with few columns that are reread in full."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str, codec: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, giving downstream reads column pruning and accurate size statistics.

    The files are not cleaned up, since a returned DataFrame may still read them. Otherwise, use ``ScratchSpace``.
    """
    return _write_and_read_back(df, scratch_folder(df.sparkSession, prefix), codec)


def _write_and_read_back(df: DataFrame, folder: str, codec: str | None) -> DataFrame:
    df.write.parquet(folder, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Folder:
    """A folder on any file system that Spark is configured for. ``uri`` is its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._files.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> list[Folder]:
        """Return the folder's entries sorted by name, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [
            Folder(self._spark, uri)
            for uri in sorted(entry.getPath().toString() for entry in entries)
        ]

    def move_files_to(self, target: Folder) -> None:
        """Move the folder's entries into ``target``, skipping any that already exist there."""
        target.create()
        for entry in self._files.listStatus(self._path):
            source = entry.getPath()
            destination = target._path.suffix(f"/{source.getName()}")
            if not self._files.exists(destination) and not self._files.rename(
                source, destination
            ):
                raise OSError(f"Cannot move {source} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def has_marker(self, name: str) -> bool:
        return self._files.exists(self._path.suffix(f"/{name}"))

    def set_marker(self, name: str) -> None:
        self._files.createNewFile(self._path.suffix(f"/{name}"))


class UniqueFolder(Folder):
    """A folder with a unique random name. It has no other writers, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


class ScratchSpace(UniqueFolder):
    """Storage for intermediate tables in the shared folder. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, shared_folder(spark))

    def keep(self, df: DataFrame, codec: str | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet. The result is readable until this folder is deleted."""
        return _write_and_read_back(df, f"{self.uri}/{uuid.uuid4().hex}", codec)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()
