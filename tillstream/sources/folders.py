"""Directory operations on any file system Spark is configured for: local, HDFS or cloud object storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import copy_files
from pyspark.sql import SparkSession

_ARROW_FS_SCHEMES = {"file", "hdfs", "s3", "gs"}


class Folder:
    """A thin wrapper around the Hadoop FileSystem API, rooted at one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._at().getFileSystem(self._conf)
        self._own: set[str] = set()

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._files.exists(self._at(name))

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._at())

    def file_bytes(self) -> int:
        """Return the size in bytes of the file at this path."""
        return self._files.getFileStatus(self._at()).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in the Parquet file at this path."""
        reader = self.spark._jvm.org.apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._conf, self._at()).getBlocks().size()

    def require(self, description: str, name: str = "") -> Folder:
        """Return ``self``, or raise ``FileNotFoundError`` mentioning ``description`` if the path is missing."""
        if not self.exists(name):
            raise FileNotFoundError(f"No {description} found at {self.path}.")
        return self

    def names(self, name: str = "") -> list[str]:
        """List the non-hidden entries of the directory, or of its subdirectory ``name``, in sorted order."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def create(self, name: str = "") -> None:
        """Create the directory, or its subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist, but its parent must."""
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not move {self.path}/{name} to {new_name}.")

    def copy_to(self, path: str, parallel_from_bytes: int = 256 << 20) -> None:
        """Recursively copy the directory to a new path, which becomes visible only once the copy is complete.

        Large directories are copied on the executors, provided that Arrow supports both file systems.
        """
        destination = Folder(self.spark, path)
        target_fs = destination._files
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        arrow_supported = {
            self._files.getScheme(),
            target_fs.getScheme(),
        } <= _ARROW_FS_SCHEMES
        with destination.staged_whole() as staging_path:
            if (
                arrow_supported
                and self._files.getContentSummary(self._at()).getLength()
                >= parallel_from_bytes
            ):
                target = Folder(self.spark, staging_path)
                _copy_files_distributed(
                    self.spark,
                    [
                        pair
                        for name in self.names()
                        for pair in self._mirror(name, target)
                    ],
                )
            else:
                for name in self.names():
                    copy(
                        self._files,
                        self._at(name),
                        target_fs,
                        self._hadoop_path(staging_path),
                        False,
                        self._conf,
                    )

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Create a hidden temporary subdirectory, yield its name, and delete it on exit."""
        scratch_name = f"_scratch-{uuid.uuid4().hex}"
        self.create(scratch_name)
        try:
            yield scratch_name
        finally:
            self._files.delete(self._at(scratch_name), True)

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield the path of a hidden staging directory, and commit it on success by renaming it to ``name``.

        Readers never see a partial write. If ``name`` already exists it is left unchanged, which
        makes the write idempotent.
        """
        with self.scratch() as scratch_name:
            staging_name = f"{scratch_name}/new"
            self.create(staging_name)
            yield f"{self.path}/{staging_name}"
            if not self.exists(name):
                self.move(staging_name, name)
                self._own.add(name)

    @contextmanager
    def staged_whole(self) -> Iterator[str]:
        """Like :meth:`staged`, but for this directory itself, which must not exist. Yield a fully qualified path."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists; choose a new path.")
        qualified = self._files.makeQualified(self._at())
        with Folder(self.spark, qualified.getParent().toString()).staged(
            qualified.getName()
        ) as staging_path:
            yield staging_path

    def discard_own(self, name: str) -> None:
        """Delete an entry only if this instance committed it."""
        if name in self._own:
            self._own.remove(name)
            self._files.delete(self._at(name), True)

    def _mirror(self, name: str, target: Folder) -> Iterator[tuple[str, str]]:
        """Recreate the directory tree of ``name`` in ``target``, and yield each file's source and target URI."""
        if self._files.isFile(self._at(name)):
            yield self._address(name), target._address(name)
            return
        target.create(name)
        for status in self._files.listStatus(self._at(name)):
            yield from self._mirror(f"{name}/{status.getPath().getName()}", target)

    def _address(self, name: str) -> str:
        return self._files.makeQualified(self._at(name)).toUri().toASCIIString()

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


def _copy_files_distributed(
    spark: SparkSession, uri_pairs: list[tuple[str, str]]
) -> None:
    def copy_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                copy_files(pair["source"], pair["target"])
            yield batch

    files_df = spark.createDataFrame(uri_pairs, "source string, target string")
    files_df.mapInArrow(copy_partition, files_df.schema).write.format("noop").mode(
        "append"
    ).save()
